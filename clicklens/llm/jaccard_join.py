"""Near-duplicate documents: an exact similarity join on word shingles.

Documents with equal shingle sets form one class, and one document of each
class stands for it. Two sets of similarity 0.75 or more differ in few
shingles, so among a large enough part of one set, taken in a fixed order,
some must be shared. The order puts rare shingles first:

1. Shingles in the lower third of the hash range are counted. Each rare one
   is an index key on its own, and the number of keys that two documents share
   must reach what the similarity implies.
2. Documents with too few rare shingles there (short ones, or made of widely
   shared passages) are indexed again among themselves, by all their shingles.
3. Those that still have too few consist of frequent shingles, of which one
   alone says little. Their prefix grows to the whole set, and the index keys
   are combinations of several shingles (see ``combinations``).

Documents that share a rare combination are compared pair by pair. All other
candidates that hang together form clusters, inside which every pair of sets
is compared exactly. Large clusters are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations as choices

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from clicklens.llm.components import components
from clicklens.llm.storage import stored

WORDS = 5
#: Two documents link when 100 * common >= SIMILAR * all shingles of both.
SIMILAR = 75
#: Shingles in more sets than this are frequent.
RARE = 8
#: Part of the hash range that the first index covers.
LOWER = 1 / 3
#: Combinations in more sets than this lead their sets to one cluster.
RARE_COMBINATION = 16
#: Least mean number of shingles from which combinations are made.
GROUP = 3
#: Sets compared as one block.
BLOCK = 256
TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles. Words
    are separated by ASCII white space and only A-Z lose their case; fewer
    than five words are one shingle, no words none."""
    words = (text or "").encode().lower().split()
    if len(words) < WORDS:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i:i + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def _sets(docs: DataFrame, part: float) -> DataFrame:
    """``doc_id, n, digest, keys``: set size, digest of the set, and the
    hashes (packed) in the lower ``part`` of the range."""
    limit = TOP if part >= 1 else np.uint64(int(part * 2 ** 64))

    def run(batches):
        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([s[:np.searchsorted(s, limit, side="right")].tobytes() for s in sets], pa.binary())],
                ["doc_id", "n", "digest", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n long, digest binary, keys binary")


def _keys(sets: DataFrame) -> DataFrame:
    """One row per document and key. A key that many documents of a batch
    share is frequent for sure: it becomes one row of weight RARE + 1, and its
    documents only count it (``known``), so no key gathers a row per document."""
    def run(batches):
        for batch in batches:
            keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in batch.column(2)]
            if not keys:
                continue
            row = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = np.concatenate(keys)
            order = np.argsort(flat)
            flat, row = flat[order], row[order]
            start = np.flatnonzero(np.append(True, flat[1:] != flat[:-1])) if len(flat) else np.zeros(0, int)
            size = np.diff(np.append(start, len(flat)))
            often = np.repeat(size > RARE, size)
            heads = flat[start[size > RARE]]
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            known = np.bincount(row[often], minlength=len(keys))
            some = np.flatnonzero(known)
            single = row[~often]
            counts = np.concatenate([np.ones(len(single), int), np.full(len(heads), RARE + 1), np.zeros(len(some), int)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([flat[~often], heads, ids[some].astype(np.uint64)]).view(np.int64)),
                 pa.array(np.concatenate([ids[single], np.zeros(len(heads), int), ids[some]])),
                 pa.array(np.concatenate([n[single], np.zeros(len(heads), int), n[some]])),
                 pa.array(counts.astype(np.int32)),
                 pa.array(np.concatenate([np.zeros(len(single) + len(heads), int), known[some]]).astype(np.int32))],
                ["key", "doc_id", "n", "weight", "known"])

    return sets.select("doc_id", "n", "keys").mapInArrow(run, "key long, doc_id long, n long, weight int, known int")


def _index(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidate links (``a, b``) from rare keys, and the documents with too
    few of them to be sure of meeting each other."""
    rows = _keys(sets).withColumn("found", F.sum("weight").over(Window.partitionBy("key")))
    rows = stored(rows.where((F.col("found") > 1) | (F.col("known") > 0)), "shared-keys")
    frequent = rows.where((F.col("known") > 0) | (F.col("found") > RARE) & (F.col("weight") == 1)).groupBy("doc_id").agg(
        F.sum(F.when(F.col("known") > 0, F.col("known")).otherwise(1)).alias("frequent"))
    sized = sets.select("doc_id", "n", (F.length("keys") / 8).cast("long").alias("keys")).join(
        frequent, "doc_id", "left").select("doc_id", "n", (F.col("keys") - F.coalesce("frequent", F.lit(0))).alias("rare"))
    spare = F.col("n") - F.ceil(F.col("n") * SIMILAR / 100)
    few = sized.where(F.col("rare") <= spare).select("doc_id")
    rare = rows.where(f"found between 2 and {RARE} and weight = 1").select("key", "doc_id", "n")
    other = rare.select("key", F.col("doc_id").alias("b"), F.col("n").alias("n_b"))
    pairs = rare.join(other, "key").where(
        (F.col("doc_id") < F.col("b")) & (100 * F.least("n", "n_b") >= SIMILAR * F.greatest("n", "n_b")))
    shared = pairs.groupBy(F.col("doc_id").alias("a"), "b", F.col("n").alias("n_a"), "n_b").agg(F.count("*").alias("shared"))
    # Sets that are similar enough have at least this many shingles in common.
    common = F.ceil((F.col("n_a") + F.col("n_b")) * SIMILAR / (100 + SIMILAR))
    for side in ("a", "b"):
        shared = shared.join(sized.select(F.col("doc_id").alias(side), F.col("rare").alias(f"rare_{side}")), side)
        shared = shared.where(F.col("shared") >= F.col(f"rare_{side}") - (F.col(f"n_{side}") - common))
    return shared.select("a", "b"), few


@cache
def _left_out(size: int, count: int) -> np.ndarray:
    """All ways to leave out ``count`` of ``size`` places, one per row."""
    return np.array(list(choices(range(size), count)), np.int64)


def combinations(shingles: np.ndarray) -> np.ndarray:
    """Hashes of shingle combinations; similar sets have one in common.

    The hash range is cut into groups of 3 to 6 shingles on average. Over all
    groups, at most a quarter of what two similar sets hold differs, so this
    is true of one group as well. There each set needs to leave out at most a
    quarter of its shingles to reach what both have. Every such remainder is a
    combination, hashed as a sum. The number of groups follows from the power
    of two below the set's size. Sets that may have a partner beyond the next
    power are grouped that way too.
    """
    found = []
    power = 1 << max(0, len(shingles).bit_length() - 1)
    for size in [power, 2 * power] if 100 * len(shingles) >= SIMILAR * 2 * power else [power]:
        groups = max(1, size // GROUP)
        group = (shingles >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
        start = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, int)
        held = np.diff(np.append(start, len(group)))
        for n in np.unique(held).tolist():
            members = shingles[start[held == n][:, None] + np.arange(n)]
            whole = members.sum(axis=1, dtype=np.uint64)
            found.append(whole)
            for count in range(1, n * (100 - SIMILAR) // 100 + 1):
                out = members[:, _left_out(n, count)].sum(axis=2, dtype=np.uint64)
                found.append((whole[:, None] - out).ravel())
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _combined(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates that share a combination: pairs (``a, b``) from rare ones,
    and links from every other to the smallest document that has it. Both
    grow with the rows, whatever the number of documents per combination."""
    def run(batches):
        for batch in batches:
            keys = [combinations(np.frombuffer(k.as_buffer(), np.uint64)) for k in batch.column(2)]
            times = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)),
                 *(pa.array(np.repeat(batch.column(i).to_numpy(), times)) for i in (0, 1))], ["key", "doc_id", "n"])

    rows = stored(sets.select("doc_id", "n", "keys").mapInArrow(run, "key long, doc_id long, n long"), "combinations")
    first = rows.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("held")).where("held > 1")
    shared = stored(rows.join(first, "key"), "shared-combinations")
    rare = shared.where(F.col("held") <= RARE_COMBINATION)
    pairs = rare.select("key", F.col("doc_id").alias("a"), "n").join(
        rare.select("key", F.col("doc_id").alias("b"), F.col("n").alias("n_b")), "key").where(
        (F.col("a") < F.col("b")) & (100 * F.least("n", "n_b") >= SIMILAR * F.greatest("n", "n_b")))
    links = shared.where((F.col("held") > RARE_COMBINATION) & (F.col("doc_id") != F.col("b")))
    return pairs.select("a", "b").distinct(), links.select(F.col("doc_id").alias("a"), "b").distinct()


def _similar_pairs(sets: DataFrame, pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """The pairs (``a, b``) of similar sets, without those inside one cluster."""
    for side in ("a", "b"):
        pairs = pairs.join(clusters.select(F.col("id").alias(side), F.col("component").alias(f"cluster_{side}")), side, "left")
    pairs = pairs.where(~F.coalesce(F.col("cluster_a") == F.col("cluster_b"), F.lit(False))).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("keys").alias(f"keys_{side}")), side)

    def run(batches):
        for batch in batches:
            similar = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(k.as_buffer(), np.uint64) for k in (left, right))
                common = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(100 * common >= SIMILAR * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return pairs.select("a", "b", "keys_a", "keys_b").mapInArrow(run, "a long, b long")


def linked(left: list[np.ndarray], right: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Positions (i, j) of sets of ``left`` and ``right`` that are similar."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    both = np.concatenate([*left, *right])
    names, column, times = np.unique(both, return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    row = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    keep = times[column] > 1
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        span = slice(*np.searchsorted(column, [at, at + 4096]))
        held = np.zeros((len(left) + len(right), 4096), np.float32)
        held[row[span], column[span] - at] = 1
        common += held[:len(left)] @ held[len(left):].T
    whole = sizes[0][:, None] + sizes[1][None, :] - common
    yield from zip(*(x.tolist() for x in np.nonzero((100 * common >= SIMILAR * whole) & (common > 0))))


def _forest(ids: list[int], pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The pairs that join two parts not yet joined; they connect what all
    pairs connect."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in pairs:
        x, y = top(a), top(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            yield a, b


def _verified(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links (``a, b``) that connect the similar documents of each cluster."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(sizes, "component").select(
        F.col("id").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    # Every two blocks of a cluster meet once, as (smaller, larger).
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
        F.least(x, F.col("block")).alias("low"), F.greatest(x, F.col("block")).alias("high")))
    sets = _sets(docs.join(placed.select("doc_id"), "doc_id", "left_semi"), 1.0).select("doc_id", "keys")
    rows = sets.join(placed, "doc_id").select("doc_id", "keys", "component", "block", F.explode(meets).alias("meet"))
    group = ["component", "meet.low", "meet.high"]

    def run(batches):
        now, held = None, []

        def compare():
            if len(held) < 2:
                return []
            low = [h for h in held if h[2] == now[1]]
            high = low if now[1] == now[2] else [h for h in held if h[2] != now[1]]
            found = ((low[i][0], high[j][0]) for i, j in linked([h[1] for h in low], [h[1] for h in high]))
            return list(_forest([h[0] for h in held], found))

        def batch_of(links):
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            links = []
            for doc, keys, block, *key in zip(batch.column(0).to_pylist(), batch.column(1),
                                              *(c.to_pylist() for c in batch.columns[2:])):
                if key != now:
                    links += compare()
                    now, held = key, []
                held.append((doc, np.frombuffer(keys.as_py(), np.uint64), block))
                key = None
            yield batch_of(links)
        yield batch_of(compare())

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flat = rows.select("doc_id", "keys", "block", "component", F.col("meet.low").alias("low"), F.col("meet.high").alias("high"))
    return flat.repartition(tasks, "component", "low", "high").sortWithinPartitions("component", "low", "high").mapInArrow(
        run, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of similarity 0.75
    or more lead to, the document itself included. Null and empty texts have
    no shingles and no links. Rows with a null ``doc_id`` are left out;
    repeated rows get equal results; other columns are ignored.
    """
    docs = docs.where("doc_id is not null")
    sets = stored(_sets(docs, LOWER), "shingle-sets")
    classes = sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("size"))
    alone = stored(sets.dropDuplicates(["doc_id"]).join(classes.select("doc_id"), "doc_id", "left_semi"), "class-sets")
    links, few = _index(alone)
    few = stored(few, "few-rare-keys")
    again = stored(_sets(docs.join(few, "doc_id", "left_semi"), 1.0).dropDuplicates(["doc_id"]), "full-sets")
    more, fewer = _index(again)
    pairs, last = _combined(again.join(fewer, "doc_id", "left_semi"))
    clusters = stored(components(links.union(more).union(last)), "clusters")
    found = components(_verified(docs, clusters).union(_similar_pairs(again, pairs, clusters)))
    joined = classes.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.join(joined, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
