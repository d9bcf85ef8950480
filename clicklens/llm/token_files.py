"""Token files: the ids of a corpus under a canonical, length-limited Huffman
code built from the counts of all ids.

A token folder holds two Parquet tables. ``code`` gives the number of bits of
each id, from which the canonical code follows. ``blocks`` has one row per
document, in ascending ``doc_id`` order over consecutive files: its ids as a
block of bits that decodes on its own, with the bit offset of every
``MARK_IDS``-th id, so many places of a block decode side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.storage import stored
from clicklens.llm.word_ids import WordIds, load, shared_spec

MARK_IDS = 256
#: Decoding reads codes of at most this many bits.
MOST_BITS = 24
#: About as many ids are decoded together.
DECODE_IDS = 2_000_000
BLOCKS = "part int, doc_id long, start long, n_tokens long, bits binary, marks binary"


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits per symbol of the best prefix code with codes of at most
    ``limit`` bits, by package-merge. ``counts`` are positive."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.sort(counts).astype(np.float64)
    # Each level merges the leaves with pairs from the level below.
    is_leaf, level = [], leaves
    for _ in range(limit):
        merged = np.argsort(level_all := np.concatenate([leaves, [] if not is_leaf else packages]), kind="stable")
        is_leaf.append(merged < n)
        level = level_all[merged]
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
    bits, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(is_leaf):
        chosen = int(leaf[:take].sum())
        bits[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return bits


class Code:
    """Canonical code of the ids in ``ids`` with ``bits`` bits each."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, self.lengths = ids[order].astype(np.uint32), bits[order].astype(np.int64)
        self.width = int(self.lengths.max(initial=1))
        spans = 1 << (self.width - self.lengths)
        first = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self.code_of = np.zeros(size, np.uint64)
        self.code_of[self.ids] = first >> (self.width - self.lengths)
        self.length_of = np.zeros(size, np.int64)
        self.length_of[self.ids] = self.lengths
        # Every possible next ``width`` bits start with exactly one code.
        self.next_id = np.zeros(1 << self.width, np.uint32)
        self.next_id[: spans.sum()] = np.repeat(self.ids, spans)
        self.next_bits = np.ones(1 << self.width, np.int64)
        self.next_bits[: spans.sum()] = np.repeat(self.lengths, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The block of bits of ``ids`` and its marks."""
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        marks = starts[::MARK_IDS].astype("<u8")
        # Codes that start in one 32-bit word add up to it and the start of the next.
        placed = self.code_of[ids] << (64 - (starts & 31) - lengths).astype(np.uint64)
        sums = np.add.reduceat(placed, np.flatnonzero(np.diff(starts >> 5, prepend=-1)))
        words = np.append(sums >> np.uint64(32), np.uint64(0))
        words[1:] += sums & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], marks.tobytes()

    def decode(self, blocks: list[tuple[bytes, bytes, int]]) -> np.ndarray:
        """The ids of blocks of (bits, marks, number of ids), in a row. Every
        step reads one id at each mark of all blocks."""
        data = np.frombuffer(b"".join(b for b, _, _ in blocks) + bytes(4), np.uint8).astype(np.uint32)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at_byte = np.cumsum([0, *(len(b) for b, _, _ in blocks)])
        at = np.concatenate([np.frombuffer(m, "<u8").astype(np.int64) + 8 * s for (_, m, _), s in zip(blocks, at_byte)])
        counts = np.concatenate([np.minimum(MARK_IDS, n - np.arange(0, n, MARK_IDS)) for _, _, n in blocks])
        to = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), "<u4")
        order = np.argsort(-counts, kind="stable")
        at, to, left = at[order], to[order], np.searchsorted(-counts[order], -np.arange(MARK_IDS), side="left")
        for step, k in enumerate(left):
            if not k:
                break
            at, to = at[:k], to[:k]
            peek = (words[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[to + step] = self.next_id[peek]
            at = at + self.next_bits[peek]
        return out


def _tokenised(docs: DataFrame, tokenizer: str, folder: str | None, end_id: int) -> DataFrame:
    """``doc_id, ids`` with the end id appended. Ids under 65,536 are stored
    in two bytes each, larger ones in four (``wide``)."""
    spec = shared_spec(docs.sparkSession, tokenizer, folder)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        words = load(WordIds, spec.value)
        for batch in batches:
            packed, wide = [], []
            for text in batch.column(1):
                ids = np.frombuffer(words.encode(text.as_py()) + end, "<u4")
                wide.append(bool(ids.max() > 0xFFFF))
                packed.append(ids.tobytes() if wide[-1] else ids.astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(wide), pa.array(packed, pa.binary())],
                                             ["doc_id", "wide", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, wide boolean, ids binary")


def _ids(wide, packed) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), "<u4" if wide.as_py() else "<u2")


def _id_counts(tokenised: DataFrame) -> DataFrame:
    """How often each id occurs in all documents."""
    def run(batches):
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for wide, packed in zip(batch.column(0), batch.column(1)):
                found = np.bincount(_ids(wide, packed), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    return tokenised.select("wide", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_folder(docs: DataFrame, path: str, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None,
                       end_id: int = 2, parts: int | None = None) -> None:
    """Encode the whole text of every row of ``docs`` and write the token
    folder ``path``, which must not exist.

    Each document ends with ``end_id``, so a null or empty text is a block of
    one id. Rows with equal ``doc_id`` are blocks side by side, in no set
    order; a null ``doc_id`` comes first. Other columns are ignored. The
    blocks lie in ``parts`` files (default: the session's shuffle
    partitions), each holding a range of ids.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenised = stored(_tokenised(docs, tokenizer, folder, end_id), "tokenised", compression="zstd")
    # At most one row per vocabulary entry reaches the driver.
    counts = _id_counts(tokenised).toPandas().sort_values("id")
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy()
    bits = code_lengths(n, min(MOST_BITS, max(16, len(ids).bit_length() + 1)))
    spark.createDataFrame(list(zip(ids.tolist(), bits.tolist())), "id long, bits int").coalesce(1).write.parquet(
        f"{path}/code")
    shares = [i / parts for i in range(1, parts)]
    bounds = np.array(tokenised.approxQuantile("doc_id", shares, 0.2 / parts) if shares else [])
    table = spark.sparkContext.broadcast((ids, bits))

    def encode(batches):
        code = Code(*table.value)
        for batch in batches:
            rows = []
            for doc, wide, packed in zip(*batch.columns):
                tokens = _ids(wide, packed)
                part = 0 if not doc.is_valid else int(np.searchsorted(bounds, doc.as_py(), side="left"))
                rows.append((part, doc.as_py(), 0, len(tokens), *code.encode(tokens)))
            yield _block_batch(zip(*rows))

    def place(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            n_tokens = batch.column("n_tokens").to_numpy()
            starts = start + np.cumsum(n_tokens) - n_tokens
            start += int(n_tokens.sum())
            yield _block_batch([np.full(len(starts), part), batch.column("doc_id"), starts, n_tokens,
                                batch.column("bits"), batch.column("marks")])

    tokenised.mapInArrow(encode, BLOCKS).repartitionById(parts, "part").sortWithinPartitions("doc_id").mapInArrow(
        place, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _block_batch(columns) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    names = ["part", "doc_id", "start", "n_tokens", "bits", "marks"]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k)
                                       for c, k in zip(columns, kinds, strict=True)], names)


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``DECODE_IDS`` ids."""
    group = np.cumsum(batch.column("n_tokens").to_numpy()) // DECODE_IDS
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    yield from zip(edges[:-1], edges[1:])


def read_token_folder(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a token folder.

    ``start`` is the number of ids of all documents before it. ``ids`` holds
    packed little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    code = spark.read.schema("id long, bits int").parquet(f"{path}/code").toPandas()
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")
    before = dict(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist()))
    shared = spark.sparkContext.broadcast((code["id"].to_numpy(np.int64), code["bits"].to_numpy(np.int64), before))

    def decode(batches):
        ids, bits, first = shared.value
        table = Code(ids, bits)
        for whole in batches:
            for a, b in _groups(whole) if whole.num_rows else []:
                batch = whole.slice(a, b - a)
                n = batch.column("n_tokens").to_numpy()
                found = table.decode([(x.as_py(), m.as_py(), k) for x, m, k in zip(batch.column("bits"),
                                                                                   batch.column("marks"), n.tolist())])
                ends = np.cumsum(n)
                packed = [found[e - k:e].tobytes() for e, k in zip(ends.tolist(), n.tolist())]
                base = np.array([first[p] for p in batch.column("part").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(base + batch.column("start").to_numpy()),
                     batch.column("n_tokens"), pa.array(packed, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
