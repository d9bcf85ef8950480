"""Passages that repeat across documents, from a sparse suffix array.

Only suffixes at positions that the content selects are retained: of every 35
consecutive 16-word sequences the one with the smallest hash. Two copies of a
passage of 50 words therefore retain a suffix at the same place of it.

Suffixes with the same 34 words on both sides of their start have the same
repeats, so they are one class, and only the class of the smallest document is
compared. The classes of a start are put in order as a radix sort does it. In
each round, all suffixes of a group are compared with its first one, and the
match is extended to the left and right. A passage that reaches beyond the match
can only be shared with suffixes that go on alike there; these are a group of
the next round. Each passage is followed in one group alone, and rounds end when
no group has two documents. A group may hold any number of suffixes, since each
of them needs only the first one. Groups that fit a task go through their
remaining rounds there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from clicklens.llm.storage import stored

#: Words of the shortest repeat, and of the start that retained suffixes share.
PASSAGE = 50
START = 16
#: Words compared on either side of a start; longer repeats have more starts.
SIDE = PASSAGE - START
MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ^ (a >> np.uint64(31))) * MIX + b


def _starts(hashes: np.ndarray) -> np.ndarray:
    """Hash of each sequence of START words."""
    width = 1
    while width < START:
        hashes = _mixed(hashes[:-width], hashes[width:])
        width *= 2
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def retained(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the retained suffixes, the hash of each one's start, and
    that of the start with SIDE words on both sides."""
    if len(words) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = np.zeros(len(words) + 2 * SIDE, np.uint64)
    hashes[SIDE:-SIDE] = np.fromiter((xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    pieces = _starts(hashes)
    starts = pieces[SIDE:len(pieces) - SIDE]
    windows = np.lib.stride_tricks.sliding_window_view(starts, SIDE + 1)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    around = reduce(_mixed, (pieces[at + i] for i in (*range(0, 2 * SIDE, START), 2 * SIDE)))
    # A phrase repeated on and on retains a suffix at each of its copies. Of
    # neighbours with the same surroundings, the first, the last and others at
    # most PASSAGE - START + 1 words apart do.
    again = np.append(False, around[1:] == around[:-1])
    place = np.arange(len(at)) - np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))
    every = (SIDE + 1) // np.diff(at, prepend=at[0] - 1)
    keep = ~again | ~np.append(again[1:], False) | (place % np.maximum(every, 1) == 0)
    return at[keep], starts[at[keep]], around[keep]


def _retained(docs: DataFrame) -> DataFrame:
    """``doc_id, at, size, start, around`` of all retained suffixes."""
    def run(batches):
        for batch in batches:
            texts = [(t.as_py() or "").split() for t in batch.column(1)]
            found = [retained(words) for words in texts]
            held = [len(at) for at, _, _ in found]
            column = lambda i, kind: np.concatenate([*(f[i] for f in found), np.zeros(0, kind)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), held))),
                 pa.array(column(0, np.int64).astype(np.int32)), pa.array(np.repeat([len(w) for w in texts], held).astype(np.int32)),
                 pa.array(column(1, np.uint64).view(np.int64)), pa.array(column(2, np.uint64).view(np.int64))],
                ["doc_id", "at", "size", "start", "around"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, at int, size int, start long, around long")


def _sides(texts: DataFrame) -> DataFrame:
    """The words around each start as packed 32-bit hashes: ``right`` in
    reading order, ``left`` away from the start, zeros beyond the text."""
    def run(batches):
        for batch in batches:
            for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = [crc32(w.encode()) | 1 for w in text.as_py().split()]
                codes = np.concatenate([np.zeros(SIDE, "<u4"), np.array(words, "<u4"), np.zeros(SIDE, "<u4")])
                rows = []
                for place in places.as_py():
                    at = place["at"] + SIDE
                    left, right = codes[at - SIDE:at][::-1].tobytes(), codes[at + START:at + START + SIDE].tobytes()
                    rows.append((place["start"], place["start"], place["around"], doc, left, right))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (*[pa.int64()] * 4, pa.binary(), pa.binary()))],
                    ["key", "start", "around", "doc_id", "left", "right"])

    return texts.select("doc_id", "text", "places").mapInArrow(
        run, "key long, start long, around long, doc_id long, left binary, right binary")


#: Members of a group are dealt into this many parts by document, so that a
#: very large one spreads over many tasks.
SALTS = 64
SALT = f"CAST(pmod(xxhash64(doc_id), {SALTS}) AS INT)"


def _groups(rows: DataFrame, keys: list[str], *others) -> DataFrame:
    """Groups of ``rows`` by ``keys``: their smallest and largest document,
    ``others``, and one row for every salt among their members."""
    groups = rows.withColumn("salt", F.expr(SALT)).groupBy(*keys).agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.expr("bit_or(shiftleft(1L, salt))").alias("salts"), *others)
    return groups.withColumn("salt", F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> getbit(salts, s) = 1)"))).drop("salts")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` two documents have."""
    groups = _groups(rows, [key]).where("low < high").select(key, "salt")
    return rows.withColumn("salt", F.expr(SALT)).join(groups.hint("merge"), [key, "salt"], "left_semi").drop("salt")


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading words in which rows of ``a`` and ``b`` agree."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(axis=1)


@dataclass
class Suffixes:
    """Suffixes of groups as columns. The passages still to follow have
    ``least`` to ``most`` words on the left of the start."""
    key: np.ndarray
    least: np.ndarray
    most: np.ndarray
    doc: np.ndarray
    left: np.ndarray
    right: np.ndarray
    row: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Suffixes:
        sides = (np.frombuffer(b"".join(batch.column(name).to_pylist()), "<u4").reshape(-1, SIDE) for name in ("left", "right"))
        return cls(*(batch.column(name).to_numpy() for name in ("key", "least", "most", "doc_id")), *sides, np.arange(batch.num_rows))

    def take(self, rows: np.ndarray, **changed: np.ndarray) -> Suffixes:
        return Suffixes(**{name: changed.get(name, column[rows]) for name, column in vars(self).items()})

    def branch(self, side: np.ndarray, common: np.ndarray, least: np.ndarray, most: np.ndarray, seed: int) -> Suffixes:
        """The suffixes with passages left that go on after ``common`` words,
        grouped by the word with which they do."""
        there = np.flatnonzero((common < SIDE) & (least <= most))
        there = there[side[there, common[there]] != 0]
        mixed = _mixed(self.key[there].view(np.uint64), np.uint64(seed))
        for i in range(SIDE):
            mixed = np.where(i <= common[there], _mixed(mixed, side[there, i].astype(np.uint64)), mixed)
        key = (mixed ^ (mixed >> np.uint64(32))).view(np.int64)
        return self.take(there, key=key, least=least[there].astype(np.int32), most=most[there].astype(np.int32))

    def compare(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[Suffixes]]:
        """Words around each start that agree with those of the first suffix
        of its group, and the groups that follow the other passages: those with
        more words on the right than agree, then the rest with more on the left."""
        before, after = _same(self.left, left), _same(self.right, right)
        return before, after, [
            self.branch(self.right, after, self.least, np.minimum(self.most, SIDE - 1 - after), 1),
            self.branch(self.left, before, np.maximum(self.least, np.maximum(before + 1, SIDE - after)), self.most, 2)]


#: Groups of up to this many suffixes (about 10 MB) go through all their
#: rounds in one task.
TASK_ROWS = 32768
FOUND = "start long, around long, before int, after int, first long"


def _found(batch: pa.RecordBatch, rows: list[np.ndarray]) -> pa.RecordBatch:
    row, before, after, first = rows
    return pa.RecordBatch.from_arrays(
        [batch.column("start").take(pa.array(row)), batch.column("around").take(pa.array(row)), pa.array(before.astype(np.int32)),
         pa.array(after.astype(np.int32)), pa.array(first)], ["start", "around", "before", "after", "first"])


def _all_rounds(batch: pa.RecordBatch) -> pa.RecordBatch:
    """What repeats in whole groups: the words around a start that an earlier
    document, ``first``, has too."""
    now, found = Suffixes.read(batch), [[np.zeros(0, np.int64)] * 4]
    while len(now.key):
        now = now.take(np.lexsort((now.doc, now.key)))
        begin = np.flatnonzero(np.append(True, now.key[1:] != now.key[:-1]))
        first = np.repeat(begin, np.diff(np.append(begin, len(now.key))))
        before, after, groups = now.compare(now.left[first], now.right[first])
        hit = np.flatnonzero((now.doc > now.doc[first]) & (before + after >= SIDE))
        found.append([now.row[hit], before[hit], after[hit], now.doc[first[hit]]])
        now = Suffixes(*(np.concatenate(columns) for columns in zip(*(vars(g).values() for g in groups))))
    return _found(batch, [np.concatenate(column) for column in zip(*found)])


def _finished(rows: DataFrame) -> DataFrame:
    """All repeats in groups that fit a task."""
    def run(batches):
        held = None
        for batch in batches:
            held = pa.concat_batches([held, batch]) if held else batch
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(held.column("key").to_numpy(), held.column("key")[-1].as_py())) if len(held) else 0
            if whole:
                yield _all_rounds(held.slice(0, whole))
                held = held.slice(whole)
        if held:
            yield _all_rounds(held)

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(run, FOUND)


def _one_round(rows: DataFrame) -> DataFrame:
    """The repeats of each suffix in the first one of its group (``first`` is
    null if there are none), or the suffix in a group of the next round."""
    groups = _groups(rows, ["key"], F.min(F.struct("doc_id", "left", "right")).alias("first")).select("key", "salt", "first.*").toDF(
        "key", "salt", "first", "first_left", "first_right")
    names = ["key", "least", "most", "doc_id", "left", "right", "start", "around"]

    def run(batches):
        for batch in batches:
            now, first = Suffixes.read(batch), batch.column("first").to_numpy()
            sides = (np.frombuffer(b"".join(batch.column(f"first_{name}").to_pylist()), "<u4").reshape(-1, SIDE) for name in ("left", "right"))
            before, after, groups = now.compare(*sides)
            hit = np.flatnonzero((now.doc > first) & (before + after >= SIDE))
            found = _found(batch, [hit, before[hit], after[hit], first[hit]])
            yield pa.RecordBatch.from_arrays(
                [found.column(name) if name in found.schema.names else pa.nulls(len(hit), kind) for name, kind in SCHEMA], [n for n, _ in SCHEMA])
            for g in groups:
                rows = batch.take(pa.array(g.row))
                new = {"key": g.key, "least": g.least, "most": g.most}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[name]) if name in new else rows.column(name) if name in names else pa.nulls(len(rows), kind)
                     for name, kind in SCHEMA], [n for n, _ in SCHEMA])

    met = rows.withColumn("salt", F.expr(SALT)).join(groups.hint("merge"), ["key", "salt"])
    return met.mapInArrow(run, "key long, least int, most int, doc_id long, left binary, right binary, " + FOUND)


SCHEMA = [("key", pa.int64()), ("least", pa.int32()), ("most", pa.int32()), ("doc_id", pa.int64()), ("left", pa.binary()),
          ("right", pa.binary()), ("start", pa.int64()), ("around", pa.int64()), ("before", pa.int32()), ("after", pa.int32()), ("first", pa.int64())]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start_word, end_word, first_doc_id``: the stretches of words
    of each document that an earlier document (by ``doc_id``) has too.

    Words are separated by white space and compared exactly. Stretches that
    touch are one row, whose ``first_doc_id`` is the smallest of theirs. The
    first copy of a passage is never listed, nor are repeats within a
    document. Null and short texts have none; rows with a null ``doc_id`` are
    left out; rows with equal ``doc_id`` count as one document.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    suffixes = stored(_shared(stored(_retained(texts), "suffixes"), "start"), "shared-suffixes")
    first = suffixes.groupBy("start", "around").agg(F.min(F.struct("doc_id", "at")).alias("first")).select("start", "around", "first.*")
    places = _shared(first, "start").groupBy("doc_id").agg(F.collect_set(F.struct("start", "around", "at")).alias("places"))

    sides = _sides(texts.join(places, "doc_id")).withColumns({"least": F.lit(0), "most": F.lit(SIDE)})
    rows, rounds = stored(sides, "suffix-sides"), []
    while True:
        groups = stored(_groups(rows, ["key"], F.count("*").alias("held")).where("low < high").select("key", "salt", "held"), "suffix-groups")
        held = rows.withColumn("salt", F.expr(SALT)).join(groups.hint("merge"), ["key", "salt"]).drop("salt")
        rounds.append(stored(_finished(held.where(F.col("held") <= TASK_ROWS).drop("held")), "finished-suffixes"))
        if groups.where(F.col("held") > TASK_ROWS).isEmpty():
            break
        compared = stored(_one_round(held.where(F.col("held") > TASK_ROWS).drop("held")), "compared-suffixes")
        rounds.append(compared.where("first is not null").select("start", "around", "before", "after", "first"))
        rows = compared.where("first is null").drop("before", "after", "first")
    answers = reduce(DataFrame.union, rounds).groupBy("start", "around").agg(
        F.max("before").alias("before"), F.max("after").alias("after"), F.min("first").alias("first"))

    # The smallest document of a class repeats what was found for it; all words
    # around the start are a repeat in the others.
    classes = _groups(suffixes, ["start", "around"]).join(answers.hint("merge"), ["start", "around"], "left")
    whole = F.col("doc_id") > F.col("low")
    spans = suffixes.withColumn("salt", F.expr(SALT)).join(classes.hint("merge"), ["start", "around", "salt"]).select(
        "doc_id", F.greatest(F.lit(0), F.col("at") - F.when(whole, SIDE).otherwise(F.col("before"))).cast("long").alias("start_word"),
        F.least("size", F.col("at") + START + F.when(whole, SIDE).otherwise(F.col("after"))).cast("long").alias("end_word"),
        F.when(whole, F.least("low", "first")).otherwise(F.col("first")).alias("first_doc_id")).where("first_doc_id is not null")
    order = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    apart = F.col("start_word") > F.coalesce(F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return spans.distinct().withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(order)).groupBy(
        "doc_id", "stretch").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"),
                                 F.min("first_doc_id").alias("first_doc_id")).drop("stretch")


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and the white space after each."""
    starts = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
    kept, at = [], 0
    for first, end in sorted(spans):
        kept.append(text[at:starts[first]])
        at = starts[end]
    return "".join([*kept, text[at:]])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut from all but the first
    document that has it; ``n_chars``, where there is such a column, follows.
    All rows and columns stay, and texts without repeats are unchanged."""
    spans = repeated_passages(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    names, kind = docs.columns, docs.schema
    text = names.index("text")

    def run(batches):
        for batch in batches:
            texts = [t if not s else without_words(t, [(x["start_word"], x["end_word"]) for x in s])
                     for t, s in zip(batch.column(text).to_pylist(), batch.column(len(names)).to_pylist())]
            columns = [*batch.columns[:text], pa.array(texts, pa.string()), *batch.columns[text + 1:len(names)]]
            yield pa.RecordBatch.from_arrays(columns, names)

    # Names that no column of the documents has.
    longest = "_" * max(map(len, names))
    spans = spans.toDF(f"doc{longest}", f"spans{longest}")
    joined = docs.join(spans, docs["doc_id"] == spans[f"doc{longest}"], "left").select(*names, f"spans{longest}")
    cut = joined.mapInArrow(run, kind)
    return cut.withColumn("n_chars", F.length("text").cast(kind["n_chars"].dataType)) if "n_chars" in names else cut
