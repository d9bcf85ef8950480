"""Global ranking without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition. ``global_rank`` instead sorts with range partitioning, pins that
order with a checkpoint, counts the rows of each sorted partition (one small
row per partition) and adds each partition's offset to the row's position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import checkpointed


def sorted_parts(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by range and written once, with the number of each row's
    sorted partition (``_part``) and a position (``_pos``) that grows within
    it."""
    return checkpointed(df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                                  F.monotonically_increasing_id().alias("_pos")))


def global_rank(df: DataFrame, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``rank_name`` in ``order`` (which must be a total
    order for ranks to be reproducible), returned in rank order."""
    sorted_df = sorted_parts(df, order)
    # One row per partition of the sorted data: bounded by the partition count.
    per_part = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    return (ranked.withColumn(rank_name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
            .drop("_part", "_pos", "_first", "_offset")
            .sortWithinPartitions(rank_name))


def smallest_distinct(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` smallest distinct non-null values of a column, in order."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).limit(k)


def consecutive_pairs(df: DataFrame, group: str, order: list[str], value: str, next_name: str, slot: Column) -> DataFrame:
    """(group, value, next value) for each two directly consecutive rows of a
    group in ``order``.

    ``slot`` is a coarse step of the order, such as the hour of a time. Rows
    look one ahead within their group and slot, which is the only full
    shuffle, so a very large group spreads over its slots. The last row of
    each slot meets the first of the group's next slot; for that, only one
    small row per group and slot is exchanged.
    """
    rows = df.select(*dict.fromkeys([group, *order, value]), slot.alias("_slot"))
    inside = Window.partitionBy(group, "_slot").orderBy(*order)
    near = rows.withColumn("_next", F.lead(F.struct(value)).over(inside)).where(F.col("_next").isNotNull())
    place = F.struct(*order)
    ends = rows.groupBy(group, "_slot").agg(F.min_by(F.struct(value), place).alias("_first"), F.max_by(value, place).alias(value))
    following = F.lead("_first").over(Window.partitionBy(group).orderBy("_slot"))
    across = ends.withColumn("_next", following).where(F.col("_next").isNotNull())
    pair = [group, value, F.col(f"_next.{value}").alias(next_name)]
    return near.select(*pair).unionByName(across.select(*pair))
