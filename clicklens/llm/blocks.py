"""Vectors compared block by block: rows of one table pass blocks of another."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, *others: Column) -> DataFrame:
    """``vec_id``, the columns ``others`` and ``embedding`` of the rows whose
    id and vector hold no null and no non-finite component. Of rows with equal
    ``vec_id`` the one with the smallest values stays."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(*others, "embedding").alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def smallest(group: np.ndarray, *order: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` entries of each group by ``order``."""
    place = np.lexsort((*order[::-1], group))
    ranked = group[place]
    return place[np.arange(len(place)) - np.searchsorted(ranked, ranked) < k]


def fold_blocks(held: DataFrame, passing: DataFrame, start: Callable, schema: str, within: str | None = None,
                held_rows: int = 4096, parts: int = 8, part_rows: int = 1 << 20, order: Sequence[str] = ()) -> DataFrame:
    """Let every row of ``passing`` meet every row of ``held`` (of the same
    ``within``, if given) once, in blocks of bounded size.

    ``start(rows)`` takes a block of held rows and returns an object whose
    ``add(rows)`` is called with the passing rows, batch by batch, and whose
    ``result()`` gives the rows of ``schema`` at the end. The passing rows are
    dealt into ``parts``, or more if one would hold over ``part_rows``, and
    come in the given ``order``. Both tables need ``vec_id``; neither is ever
    gathered.
    """
    blocks = max(1, -(-held.count() // held_rows))
    parts = max(parts, -(-passing.count() // part_rows))
    spot = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    both = held.select("*", spot(blocks).alias("block"), every(parts).alias("part"), F.lit(0).alias("side")).unionByName(
        passing.select("*", every(blocks).alias("block"), spot(parts).alias("part"), F.lit(1).alias("side")),
        allowMissingColumns=True)
    pair = ["block", "part", *([within] if within else [])]
    tasks = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = F.pmod(F.col("block") * parts + F.col("part") + (F.xxhash64(within) % 65536 if within else 0), F.lit(tasks))
    dealt = both.repartitionById(tasks, task.cast("int")).sortWithinPartitions(*pair, "side", *order)

    def pieces(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in (*pair, "side")])
            ends = [*(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for at, end in zip([0, *ends], ends):
                if at < end:
                    yield keys[:-1, at].tolist(), keys[-1, at] == 0, batch.slice(at, end - at)

    def run(batches):
        now, block, state = None, [], None
        for key, is_held, rows in pieces(batches):
            if key != now:
                if state:
                    yield state.result()
                now, block, state = key, [], None
            if is_held:
                block.append(rows)
            elif block:
                state = state or start(pa.concat_batches(block))
                state.add(rows)
        if state:
            yield state.result()

    return dealt.mapInArrow(run, schema)
