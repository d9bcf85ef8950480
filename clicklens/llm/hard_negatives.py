"""Hard negatives for contrastive training, from exact integer products.

A negative is hard when it scores nearly as high as a positive but has another
label. All scores of a batch come from packed products: the components of
several candidates are biased to be non-negative and put into separate bit
fields of one wide whole number, so one multiplication per anchor component
serves them all. The sums of the fields never overlap; taking them apart and
removing the biases gives each exact score.

The first pass compares anchors with rows of their own label and finds the
positives. The second finds, for each positive, the best rows of other labels
in the wanted range of scores.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicklens.llm.blocks import fold_blocks, matrix, smallest, usable_vectors
from clicklens.llm.storage import stored

#: A double holds whole numbers of this many bits exactly, which lets the
#: packed numbers use the fast matrix product.
EXACT_BITS = 53
#: Anchors whose scores are held at once.
CHUNK = 256
LIMITS = np.iinfo(np.int64)


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers."""
    width = anchors.shape[1]
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    low_a, low_c = int(anchors.min()), int(candidates.min())
    bits = max(1, (width * (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c)).bit_length())
    fields, whole = EXACT_BITS // bits, np.int64
    if not fields:
        # Numbers too large for doubles: Python's whole numbers of any width.
        fields, whole = 8, object
        anchors, candidates = (np.frompyfunc(int, 1, 1)(x) for x in (anchors, candidates))
    a, c = anchors - low_a, candidates - low_c
    words = np.zeros((-(-len(c) // fields), width), a.dtype)
    for field in range(fields):
        rows = c[field::fields]
        words[:len(rows)] += rows * (1 << bits * field)
    product = (a @ words.T).astype(whole)
    scores = np.zeros((len(a), len(c)), whole)
    for field in range(fields):
        part = (product >> bits * field) & ((1 << bits) - 1)
        scores[:, field::fields] = part[:, :len(c[field::fields])]
    scores += (low_c * a.sum(axis=1)[:, None] + low_a * c.sum(axis=1) + width * low_a * low_c).astype(whole)
    return np.clip(scores, LIMITS.min, LIMITS.max).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` best allowed scores of each row."""
    k = min(k, scores.shape[1])
    masked = np.where(allowed, scores, LIMITS.min)
    least = np.partition(masked, -k, axis=1)[:, -k]
    rows, cols = np.nonzero(allowed & (scores >= least[:, None]))
    keep = smallest(rows, -scores[rows, cols], ids[cols], k=k)
    return rows[keep], cols[keep]


class _Search:
    """The best candidates of each slot of a block of anchors. ``slots`` gives
    the slots as columns of the lowest and highest 100-fold score allowed."""

    def __init__(self, anchors: pa.RecordBatch, width: int, scale: int, k: int):
        self.width, self.scale, self.k = width, scale, k
        self.ids, self.points, self.labels = self._read(anchors)
        self.found = np.zeros((4, 0), np.int64)

    def _read(self, rows: pa.RecordBatch):
        points = np.floor(self.scale * matrix(rows.column("embedding"), self.width))
        return rows.column("vec_id").to_numpy(), points, rows.column("label").to_numpy()

    def slots(self, chunk: slice, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        yield 0, self.ids[chunk, None] != ids

    def add(self, rows: pa.RecordBatch) -> None:
        ids, points, labels = self._read(rows)
        new = [self.found]
        for at in range(0, len(self.ids), CHUNK):
            chunk = slice(at, at + CHUNK)
            scores = packed_products(self.points[chunk], points)
            for slot, allowed in self.slots(chunk, scores, ids, labels):
                row, col = _best(scores, allowed, ids, self.k)
                new.append(np.stack([row + at, np.full(len(row), slot), scores[row, col], ids[col]]))
        found = np.concatenate(new, axis=1)
        order = smallest(found[0] * 65536 + found[1], -found[2], found[3], k=self.k)
        self.found = found[:, order]

    def result(self) -> pa.RecordBatch:
        row, _, score, found = self.found
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[row], found, score)],
                                          ["anchor_id", "positive_id", "positive_score"])


class _NegativeSearch(_Search):
    def __init__(self, anchors: pa.RecordBatch, low: int, high: int, **options):
        super().__init__(anchors, **options)
        self.low, self.high = low, high
        self.positives = anchors.column("positives").to_pylist()

    def slots(self, chunk, scores, ids, labels):
        own = self.positives[chunk]
        other = self.labels[chunk, None] != labels
        for slot in range(max(map(len, own))):
            there = np.array([len(p) > slot for p in own])
            score = np.array([p[slot]["positive_score"] if len(p) > slot else 0 for p in own])[:, None]
            yield slot, other & there[:, None] & (self.low * score <= 100 * scores) & (100 * scores <= self.high * score)

    def result(self) -> pa.RecordBatch:
        row, slot, score, found = self.found
        positives = [self.positives[r][s] for r, s in zip(row.tolist(), slot.tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[row]), pa.array([p["positive_id"] for p in positives], pa.int64()), pa.array(found),
             pa.array([p["positive_score"] for p in positives], pa.int64()), pa.array(score)],
            ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` from rows of ``vec_id, embedding, label``.

    Anchors are the rows where ``is_anchor`` holds. Scores are inner products
    of the components turned into ``floor(scale * x)``. An anchor's positives
    are the ``positives`` other rows of its label with the highest scores; the
    hard negatives of each are the ``negatives`` best rows of other labels
    that score between ``low`` and ``high`` percent of it. Ties go to the
    smaller id, and fewer rows come back where fewer exist.

    Rows with a null id, label or vector, or a null or non-finite component,
    take no part. Shorter vectors count as filled with zeros, and of rows with
    equal ``vec_id`` one counts. Other columns are ignored.
    """
    labelled = vectors.where(F.col("label").isNotNull()).select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    rows = stored(usable_vectors(labelled, F.col("label")), "labelled-vectors")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    anchors = rows.where(is_anchor)

    near = fold_blocks(anchors, rows, partial(_Search, width=width, scale=scale, k=positives),
                       "anchor_id long, positive_id long, positive_score long", within="label")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).groupBy(
        F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    search = partial(_NegativeSearch, width=width, scale=scale, k=negatives, low=low, high=high)
    found = fold_blocks(stored(anchors.join(chosen, "vec_id"), "anchors"), rows, search,
                        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
