"""Skew-aware joins and aggregations.

A hot key (one user owning a tenth of all actions) sends all its rows to one
shuffle partition in a plain join or aggregation. These operators find hot
keys by frequency and spread their rows over several partitions, with
results identical to the plain operation:

* ``hot_keys``: keys holding at least ``fraction`` of all rows. There can be
  at most ``1 / fraction`` of them, which bounds everything broadcast below.
* ``salted_join``: rows of a hot key get a deterministic salt in
  ``[0, n_key)``; the other side's rows of that key are copied once per salt.
  ``n_key`` is sized so each salt carries about one average partition.
* ``skew_split_join``: hot rows take the salted join, the rest join normally,
  and the two are unioned.
* ``salted_aggregate``: two-phase aggregation by (key, salt), then by key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, fraction: float = 0.05) -> DataFrame:
    """Keys whose row count is at least ``fraction`` of all rows, ranked by
    frequency: (key, action_count, share). Counting is a partial aggregate;
    the total is a one-row aggregate crossed in by broadcast."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("action_count"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("action_count") >= F.lit(float(fraction)) * F.col("_total"))
            .select(key, "action_count", (F.col("action_count") / F.col("_total")).alias("share")))


def salt_plan(hot: DataFrame, key: str, partitions: int) -> dict:
    """Salts per hot key, about ``share * partitions`` (at least 2), so each
    salt of a hot key carries roughly one average partition. ``hot`` has at
    most ``1 / fraction`` rows, so collecting it is bounded."""
    return {r[key]: salts_for(r["share"], partitions) for r in hot.select(key, "share").collect()}


def _row_salt(columns: Sequence[str], n: Column) -> Column:
    # A deterministic hash of the row's own values, so a retried task puts
    # every row in the same salt again; exact copies share a salt, which
    # does not change the join result.
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), n).cast("int")


def _salt_count(key: str, plan: dict) -> Column:
    if not plan:
        return F.lit(1)
    m = F.create_map(*[F.lit(x) for kv in plan.items() for x in kv])
    return F.coalesce(F.try_element_at(m, F.col(key)), F.lit(1))


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame,
                how: str = "inner", partitions: int | None = None) -> DataFrame:
    """Equi-join on ``key`` that splits hot keys over several partitions.

    ``hot`` holds the hot keys with their ``share`` (see ``hot_keys``). Rows
    of ``big`` with a hot key get a salt in ``[0, n_key)``; rows of ``small``
    with that key are copied ``n_key`` times, once per salt; every other row
    has salt 0. The salt counts are a literal map, so no extra join is
    planned. ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept).
    """
    spark = big.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = salt_plan(hot, key, parts)
    n = _salt_count(key, plan)
    b = big.withColumn("_salt", F.when(n > 1, _row_salt(big.columns, n)).otherwise(F.lit(0)))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1)))
    return b.join(s, [key, "_salt"], how).drop("_salt")


def skew_split_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame,
                    how: str = "inner") -> DataFrame:
    """Rows with a hot key take a salted join and the others a plain one; the
    results are unioned. The planner broadcasts the few rows of ``small`` with
    a hot key where their size allows it."""
    hk = F.broadcast(hot.select(key))  # at most 1 / fraction rows
    rest = big.join(hk, key, "left_anti").join(small, key, how)
    return salted_join(big.join(hk, key, "left_semi"), small.join(hk, key, "left_semi"), key, hot, how).unionByName(rest)


def salted_aggregate(df: DataFrame, key: str | Sequence[str], value: str, n: int = 16,
                     salt_columns: Sequence[str] | None = None) -> DataFrame:
    """Count, sum, min and max of ``value`` per key in two phases: first per
    (key, salt), which spreads a hot key over ``n`` tasks, then per key."""
    keys = [key] if isinstance(key, str) else list(key)
    salt = _row_salt(salt_columns or df.columns, F.lit(n))
    first = (df.withColumn("_salt", salt).groupBy(*keys, "_salt")
             .agg(F.count(value).alias("n"), F.sum(value).alias("s"),
                  F.min(value).alias("lo"), F.max(value).alias("hi")))
    return first.groupBy(*keys).agg(F.sum("n").alias("count"), F.sum("s").alias("sum"),
                                    F.min("lo").alias("min"), F.max("hi").alias("max"))


def per_user_activity(actions: DataFrame) -> DataFrame:
    """Actions, distinct sessions and first and last date per user.

    The first phase groups by (user, session), which already spreads a hot
    user's rows over many tasks; the second combines per user after map-side
    partial aggregation, so no task sees more than one row per user and input
    partition.
    """
    per_session = actions.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("d0"), F.max("date").alias("d1"))
    return per_session.groupBy("user_id").agg(
        F.sum("n").alias("action_count"), F.count(F.lit(1)).alias("session_count"),
        F.min("d0").alias("first_date"), F.max("d1").alias("last_date"))


def salts_for(share: float, partitions: int) -> int:
    return max(2, math.ceil(share * partitions))
