"""Generic relational jobs: ordered joins, parent-child joins, sort-merge joins, averages and simple sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def customer_orders_sorted(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their customer, ordered by customer then order. The planner
    broadcasts the customers where their size in bytes allows it."""
    c = customers.select("c_custkey", "c_name")
    o = orders.select(F.col("o_custkey").alias("c_custkey"), "o_orderkey", "o_totalprice")
    return (o.join(c, "c_custkey")
            .select("c_custkey", "c_name", "o_orderkey", "o_totalprice")
            .orderBy("c_custkey", "o_orderkey"))


def average_by_key(df: DataFrame, key: str, value: str, count_name: str = "count",
                   avg_name: str = "avg") -> DataFrame:
    """Mean of the non-null values per key (partial sum and count combined
    map-side, then merged)."""
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.count(value).alias(count_name), F.avg(value).alias(avg_name)))


def join_parent_child(child: DataFrame, parent: DataFrame, on: str, name: str,
                      how: str = "left") -> DataFrame:
    """1:N join keeping orphan children with an empty parent name; duplicate
    parents collapse to ``max(name)``. ``how="inner"`` drops orphans."""
    p = parent.groupBy(on).agg(F.max(name).alias(name), F.lit(True).alias("_parent"))
    j = child.join(p, on, how)
    return j.withColumn(name, F.when(F.col("_parent").isNull(), F.lit("")).otherwise(F.col(name))).drop("_parent")


def join_sort_merge(a: DataFrame, b: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Sort-merge join (``inner`` or full ``outer``). On tables bucketed and
    sorted by the key the shuffle and sort disappear."""
    if how not in ("inner", "outer", "full"):
        raise ValueError("how must be inner or outer")
    return a.hint("merge").join(b, on, "full" if how == "outer" else how)


def top_n_per_group(df: DataFrame, key: str, order: str, n: int = 3, rank_name: str = "rank") -> DataFrame:
    """Largest ``order`` values per key, ordered by the column's type (so 100
    beats 9); the remaining columns break ties. The ``<= n`` filter lets
    Spark keep n rows per key and partition before the shuffle."""
    w = Window.partitionBy(key).orderBy(F.desc(order), *[F.asc(c) for c in df.columns if c not in (key, order)])
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def join_left_fill(keys: DataFrame, *counts: DataFrame, on: str = "category_id") -> DataFrame:
    """Left-join several per-key count tables to a key table; a key missing
    from a count table gets 0 in its columns. (Where the counts come from one
    source, a single conditional aggregation is cheaper: see
    ``operators.sessions.category_counts``.)"""
    out = keys
    for c in counts:
        out = out.join(c, on, "left")
        for name in c.columns:
            if name != on:
                out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return out


def period_stats(df: DataFrame, key: str, value: str, recent: str) -> DataFrame:
    """Count, total, min, max and integer mean (toward zero) of ``value`` per
    key, overall and over the rows flagged by the boolean column ``recent``
    (0 and null when none). All partial aggregates, combined map-side."""
    per = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"), F.min(value).alias("min"),
        F.max(value).alias("max"), F.count_if(F.col(recent)).alias("recent_n"),
        F.sum(F.when(F.col(recent), F.col(value))).alias("_recent_total"))
    return per.select(key, "n", "total", "min", "max", F.expr("total div n").alias("mean"), "recent_n",
                      F.expr("CASE WHEN recent_n > 0 THEN _recent_total div recent_n END").alias("recent_mean"))
