"""Exact top-k search by inner product with a cover tree over queries and
data.

The tree's centres come from a bounded sample; each level halves the radius
that its centres cover. Every vector, query or not, belongs to the leaf of its
nearest centre, and a leaf's covering radius is measured over all of them. Two
nodes bound every score between them:

    q.x <= a.b + r(b)|a| + r(a)|b| + r(a)r(b)

with centres a, b and radii r. A query's k-th best score within the sample is
the least that its neighbours must reach. Walking both trees at once leaves out
the node pairs bounded below it, and the limits rise while the search runs.

Vectors are stored with as few bytes per component as they need. The queries
are held in few large groups and every data vector passes each group once, so
what is shuffled stays a small multiple of the data at any size, and results
stay exact whatever is pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicklens.llm.blocks import fold_blocks, matrix, smallest
from clicklens.llm.storage import stored

#: Queries held at once, and parts of the data that pass them side by side.
GROUP_ROWS, PARTS = 1 << 17, 16
#: Queries and data vectors multiplied at once.
QUERY_ROWS, DATA_ROWS = 2048, 1024


@dataclass
class CoverTree:
    """Centres in order of insertion; the first ``sizes[i]`` of them are the
    nodes of level i. ``parents[i]`` names each node's parent one level up."""
    centres: np.ndarray
    sizes: list[int]
    parents: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, leaves: int) -> CoverTree:
        """Insert the point farthest from all centres until ``leaves`` are
        in. A new level starts whenever that distance has halved."""
        gap = np.full(len(points), np.inf)
        order, sizes, limit = [], [], None
        nxt = 0
        while len(order) < min(leaves, len(points)):
            order.append(nxt)
            gap = np.minimum(gap, np.linalg.norm(points - points[nxt], axis=1))
            nxt = int(gap.argmax())
            limit = gap[nxt] if limit is None else limit
            if gap[nxt] <= limit / 2 or not gap[nxt]:
                sizes.append(len(order))
                limit = gap[nxt]
            if not gap[nxt]:
                break
        sizes = sorted({1, *sizes, len(order)})
        centres = points[order]
        parents = [np.zeros(1, int)]
        for above, here in zip(sizes, sizes[1:]):
            parents.append(nearest(centres[:here], centres[:above]))
        return cls(centres, sizes, parents)

    def radii(self, leaf_radii: np.ndarray) -> list[np.ndarray]:
        """Covering radius of every node by level; minus infinity if empty."""
        levels = [leaf_radii]
        for below, above, parents in zip(self.sizes[::-1], self.sizes[-2::-1], self.parents[::-1]):
            far = np.linalg.norm(self.centres[:below] - self.centres[parents], axis=1) + levels[0]
            top = np.full(above, -np.inf)
            np.maximum.at(top, parents, far)
            levels.insert(0, top)
        return levels

    def bounds(self, query_radii: np.ndarray, data_radii: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """The highest score possible between each query leaf (row) and data
        leaf (column); minus infinity where a level of the trees shows that it
        is below the query leaf's ``worst``."""
        queries, data = self.radii(query_radii), self.radii(data_radii)
        least = [worst]
        for above, parents in zip(self.sizes[-2::-1], self.parents[::-1]):
            top = np.full(above, np.inf)
            np.minimum.at(top, parents, least[0])
            least.insert(0, top)
        norms = np.linalg.norm(self.centres, axis=1)
        a, b = np.zeros(1, int), np.zeros(1, int)
        for level in range(len(self.sizes)):
            if level:
                children = [np.flatnonzero(self.parents[level] == p) for p in range(self.sizes[level - 1])]
                grown = [np.array(np.meshgrid(children[i], children[j])).reshape(2, -1) for i, j in zip(a, b)]
                a, b = np.concatenate(grown, axis=1) if grown else (a, b)
            ra, rb = queries[level][a], data[level][b]
            there = (ra >= 0) & (rb >= 0)
            a, b, ra, rb = a[there], b[there], ra[there], rb[there]
            bound = (self.centres[a] * self.centres[b]).sum(axis=1) + rb * norms[a] + ra * norms[b] + ra * rb
            bound += np.abs(bound) * 1e-9 + 1e-6
            keep = bound >= least[level][a]
            a, b, bound = a[keep], b[keep], bound[keep]
        out = np.full((len(self.centres),) * 2, -np.inf)
        out[a, b] = bound
        return out


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class TopK:
    """The ``k`` best data vectors of each query of a group, while the data
    passes in order of leaf and id."""

    def __init__(self, rows: pa.RecordBatch, k: int, bounds: np.ndarray, unpack):
        leaf = rows["leaf"].to_numpy()
        order = np.argsort(leaf, kind="stable")
        self.k, self.bounds, self.unpack = k, bounds, unpack
        self.leaves, self.starts = np.unique(leaf[order], return_index=True)
        self.sizes = np.diff([*self.starts, len(order)])
        self.ids, self.points = rows["vec_id"].to_numpy()[order], unpack(rows["vector"])[order]
        self.none = np.iinfo(np.int64).min + 1 if self.points.dtype == np.int64 else -np.inf
        self.scores = np.full((len(order), k), self.none, self.points.dtype)
        self.found = np.full((len(order), k), np.iinfo(np.int64).max)
        low = rows["low"].to_numpy(zero_copy_only=False)[order]
        self.least = np.where(np.isnan(low), self.none, low).astype(self.points.dtype)

    def add(self, rows: pa.RecordBatch) -> None:
        ids, leaf, points = rows["vec_id"].to_numpy(), rows["leaf"].to_numpy(), self.unpack(rows["vector"])
        for at in range(0, len(ids), DATA_ROWS):
            part = slice(at, at + DATA_ROWS)
            highest = self.bounds[np.ix_(self.leaves, np.unique(leaf[part]))].max(axis=1)
            reached = np.repeat(highest >= np.minimum.reduceat(self.least, self.starts), self.sizes)
            queries = np.flatnonzero(reached)
            for q in range(0, len(queries), QUERY_ROWS):
                self._meet(queries[q:q + QUERY_ROWS], ids[part], points[part])

    def _meet(self, queries: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        scores = self.points[queries] @ points.T
        # Scores are whole numbers, and an equal one counts only with a smaller id.
        kth, last = self.scores[queries, -1], self.found[queries, -1]
        needed = np.maximum(self.least[queries], kth + (last < ids.min()))
        rows, cols = np.nonzero(scores >= needed[:, None])
        other = self.ids[queries[rows]] != ids[cols]
        rows, cols = rows[other], cols[other]
        if not len(rows):
            return
        touched = np.unique(rows)
        mine = queries[touched]
        group = np.concatenate([rows, np.repeat(touched, self.k)])
        values = np.concatenate([scores[rows, cols], self.scores[mine].ravel()])
        names = np.concatenate([ids[cols], self.found[mine].ravel()])
        best = smallest(group, -values, names, k=self.k)
        self.scores[mine], self.found[mine] = values[best].reshape(-1, self.k), names[best].reshape(-1, self.k)
        self.least[mine] = np.maximum(self.least[mine], self.scores[mine, -1])

    def result(self) -> pa.RecordBatch:
        rows, cols = np.nonzero(self.scores > self.none)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[rows]), pa.array(self.found[rows, cols]), pa.array(self.scores[rows, cols].astype(np.int64))],
            ["query_id", "vec_id", "score"])


def top_k_neighbours(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, leaves: int = 128,
                     sample: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vec_id,
    embedding`` where the column expression ``is_query`` holds, the ``k``
    other vectors with the highest inner product, ties to the smaller id.

    Components are turned into ``floor(scale * x)`` first, so scores are whole
    numbers. Vectors that are null, or hold a null or non-finite component,
    take no part; a shorter vector counts as filled with zeros. A vector never
    finds rows of its own id. Rows with equal id and vector count once. The
    tree is fitted on ``sample`` rows; all rows are searched.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    width, low, high = whole.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    width, low, high = width or 0, low or 0, high or 0
    some = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vec_id", "vector").toArrow().combine_chunks()
    if not len(some):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Bytes for a component, and numbers in which no score is rounded.
    packed = next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    largest = max(-low, high) ** 2 * max(1, width)
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    # One row of an id is enough: any k other rows give a limit.
    known, first = np.unique(some["vec_id"].to_numpy(), return_index=True)
    points = matrix(some["vector"].combine_chunks(), width)
    tree, pilot = CoverTree.build(points, leaves), points[first].astype(exact)

    def limits(ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Each vector's k-th best score within the sample; NaN if it has fewer."""
        out = np.full(len(ids), np.nan)
        for at in range(0, len(ids) if len(known) > k else 0, QUERY_ROWS):
            part = slice(at, at + QUERY_ROWS)
            scores = (points[part].astype(exact) @ pilot.T).astype(np.float64)
            scores[ids[part, None] == known] = -np.inf
            out[part] = np.partition(scores, len(known) - k, axis=1)[:, len(known) - k]
        return out

    def place(batches):
        for batch in batches:
            points, asks = matrix(batch["vector"], width), batch["is_query"].to_numpy(zero_copy_only=False) == True  # null: no query
            leaf = nearest(points, tree.centres)
            far = np.linalg.norm(points - tree.centres[leaf], axis=1)
            least = np.full(len(points), np.nan)
            least[asks] = limits(batch["vec_id"].to_numpy()[asks], points[asks])
            rows = points.astype(packed)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(asks), pa.array([row.tobytes() for row in rows], pa.binary()), pa.array(leaf),
                 pa.array(far), pa.array(least)], ["vec_id", "is_query", "vector", "leaf", "far", "low"])

    placed = stored(whole.mapInArrow(
        place, "vec_id long, is_query boolean, vector binary, leaf long, far double, low double").groupBy(
        "vec_id", "is_query", "vector").agg(*(F.max(name).alias(name) for name in ("leaf", "far", "low"))), "vectors")
    # One row per leaf.
    seen = placed.groupBy("leaf").agg(
        F.max("far").alias("far"), F.max(F.when(F.col("is_query"), F.col("far"))).alias("query_far"),
        F.min(F.when(F.col("is_query"), F.nanvl("low", F.lit(-np.inf)))).alias("low")).toPandas().set_index("leaf")
    column = lambda name: seen[name].astype(float).reindex(range(len(tree.centres))).fillna(-np.inf).to_numpy()
    bounds = tree.bounds(column("query_far"), column("far"), column("low"))

    def unpack(rows: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(rows.to_pylist()), packed).reshape(len(rows), width).astype(exact)

    queries = placed.where("is_query").select("vec_id", "vector", "leaf", "low")
    # Two groups at least, once they are large: more tasks for less shuffled data than more parts.
    group = min(GROUP_ROWS, max(4096, -(-queries.count() // 2)))
    found = fold_blocks(queries, placed.select("vec_id", "vector", "leaf"), lambda rows: TopK(rows, k, bounds, unpack),
                        "query_id long, vec_id long, score long", held_rows=group, parts=PARTS, part_rows=1 << 22,
                        order=("leaf", "vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.repartition("query_id").distinct().withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
