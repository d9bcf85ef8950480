"""Approximate nearest neighbours by counting collisions of single projections.

Vectors are projected on many directions, and each direction keeps its
projections as one sorted array. A query looks at a window around its own
projection in every array. A vector that lies in enough of the windows is
likely near, and only then is its score computed. When too little is found, all
windows widen together (the arrays stay as they are), until the k-th best
vector lies within the radius that the windows stand for.

The largest inner product becomes the smallest distance by one more component,
which gives all vectors the length of the longest.
"""

from __future__ import annotations

from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicklens.llm.blocks import fold_blocks, matrix, usable_vectors
from clicklens.llm.storage import stored

#: Half a window's width, as a multiple of the radius that it stands for.
HALF_WIDTH = 1.6
#: Growth of the radius when the windows widen.
WIDEN = 1.1
#: Radius of the narrowest windows; the longest vector has length 1.
LEAST = 0.05
#: Vectors indexed together, and those that give a query its first radius.
INDEXED, PROBED = 16384, 512


def directions(count: int, width: int, seed: int = 0) -> np.ndarray:
    """``count`` random directions in groups that are orthogonal, scaled so
    that a projection varies like the distance it stems from."""
    draw = np.random.default_rng(seed)
    turns = [np.linalg.qr(draw.normal(size=(width, width)))[0] for _ in range(-(-count // width))]
    return np.concatenate(turns)[:count] * np.sqrt(width)


def needed_collisions(count: int) -> int:
    """Windows in which a vector at the radius lies in most cases."""
    share = 2 * NormalDist().cdf(HALF_WIDTH) - 1
    return int(count * share - 0.5 * np.sqrt(count * share * (1 - share)))


class _Search:
    """The nearest vectors so far of a block of queries."""

    def __init__(self, queries: pa.RecordBatch, width: int, longest: float, k: int, count: int):
        self.k, self.width, self.longest = k, width, longest
        self.lines = directions(count, width + 1)
        self.ids, self.queries = queries.column("vec_id").to_numpy(), matrix(queries.column("embedding"), width)
        self.norms = np.linalg.norm(self.queries, axis=1)
        self.projected = (self.queries / self.norms[:, None]) @ self.lines[:, :-1].T
        self.best = [(np.zeros(0), np.zeros(0, np.int64))] * len(self.ids)
        self.waiting, self.rows = [], 0

    def add(self, rows: pa.RecordBatch) -> None:
        self.waiting.append(rows)
        self.rows += len(rows)
        if self.rows >= INDEXED:
            self._search()

    def _distance(self, query: int, score):
        return np.sqrt(np.maximum(0, 2 - 2 * score / (self.norms[query] * self.longest)))

    def _search(self) -> None:
        rows = pa.concat_batches(self.waiting)
        self.waiting, self.rows = [], 0
        ids, points = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding"), self.width)
        scaled = points / self.longest
        filled = np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))[:, None]])
        projections = self.lines @ filled.T
        order = np.argsort(projections, axis=1)
        arrays = list(np.take_along_axis(projections, order, axis=1))
        order = list(order)
        probed = np.sort(self.queries @ points[:PROBED].T, axis=1)[:, ::-1]
        first = probed[:, min(probed.shape[1] - 1, PROBED * self.k // len(ids))]
        for query in range(len(self.ids)):
            self._one(query, self._distance(query, first[query]), ids, points, order, arrays)

    def _one(self, query: int, radius: float, ids, points, order, arrays) -> None:
        scores, found = self.best[query]
        kth = self._distance(query, scores[-1]) if len(scores) == self.k else np.inf
        radius = max(LEAST, min(kth, radius * 0.95))
        at, need = self.projected[query], needed_collisions(len(arrays))
        verified = ids == self.ids[query]
        hits = lows = highs = None
        while True:
            low = [int(a.searchsorted(x)) for a, x in zip(arrays, at - HALF_WIDTH * radius)]
            high = [int(a.searchsorted(x, "right")) for a, x in zip(arrays, at + HALF_WIDTH * radius)]
            if hits is None:
                # Fewer vectors lie outside the first windows than inside.
                outside = [o[:a] for o, a in zip(order, low)] + [o[b:] for o, b in zip(order, high)]
                hits = len(arrays) - np.bincount(np.concatenate(outside), minlength=len(ids))
            else:
                added = [o[a:b] for o, a, b in zip(order, low, lows)] + [o[a:b] for o, a, b in zip(order, highs, high)]
                hits += np.bincount(np.concatenate(added), minlength=len(ids))
            lows, highs = low, high
            new = np.flatnonzero((hits >= need) & ~verified)
            verified[new] = True
            # Summed row by row, so that equal vectors get equal scores.
            scores = np.concatenate([scores, (points[new] * self.queries[query]).sum(axis=1)])
            found = np.concatenate([found, ids[new]])
            keep = np.lexsort((found, -scores))[:self.k]
            scores, found = scores[keep], found[keep]
            if len(scores) == self.k and self._distance(query, scores[-1]) <= radius * (1 + 1e-9) or verified.all():
                break
            radius *= WIDEN
        self.best[query] = scores, found

    def result(self) -> pa.RecordBatch:
        if self.rows:
            self._search()
        sizes = [len(found) for _, found in self.best]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, sizes)), pa.array(np.concatenate([f for _, f in self.best])),
             pa.array(np.concatenate([s for s, _ in self.best]))], ["query_id", "vec_id", "score"])


def near_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, count: int = 128) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vec_id,
    embedding`` where ``is_query`` holds, the ``k`` other vectors found with
    the highest inner product, in double precision, ties to the smaller id.

    ``count`` is the number of directions; more cost more and miss less. All
    rows are indexed. A query that finds fewer than ``k`` vectors has looked
    at all. Vectors that are null or zero, or hold a null or non-finite
    component, take no part; shorter ones count as filled with zeros. Of rows
    with equal ``vec_id`` one counts. Other columns are ignored.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = stored(usable_vectors(vectors).where(norm > 0).withColumn("norm", norm), "search-vectors")
    size = rows.agg(F.max("norm").alias("longest"), F.max(F.size("embedding")).alias("width")).first()
    search = partial(_Search, width=size["width"] or 0, longest=size["longest"] or 1.0, k=k, count=count)
    rows = rows.drop("norm")
    found = fold_blocks(rows.where(is_query), rows, search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
