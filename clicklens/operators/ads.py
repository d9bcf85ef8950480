"""Ad-click feed: record parsing and batch analytics over the parsed clicks.

A record is one (topic, partition, offset); a record delivered twice counts
once, while a producer retry (same value, new offset) is a new record. The
value is ``epoch_ms province city user_id ad_id`` separated by single spaces.
The same column expressions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.parsing import EPOCH_MS_RANGE
from clicklens.operators.relational import period_stats

# Time, province, city, user and ad, separated by single spaces.
CLICK_SHAPE = r"^([+-]?[0-9]+) ([^ ]+) ([^ ]+) ([+-]?[0-9]+) ([+-]?[0-9]+) ?\z"
RECORD_KEY = ["topic", "partition", "offset"]
CLICK_COLUMNS = ["partition", "offset", "event_ts", "date", "province", "city", "user_id", "ad_id"]


def parsed_click(value: Column) -> Column:
    """Struct of the typed fields, or null when the value does not parse:
    exactly five non-empty fields with whole-number time, user and ad, the time
    within the years 1 to 9999. One trailing space is dropped first."""
    field = lambda i: F.regexp_extract(value, CLICK_SHAPE, i)
    epoch, user, ad = (field(i).try_cast("bigint") for i in (1, 4, 5))
    epoch = F.when(epoch.between(*EPOCH_MS_RANGE), epoch)
    ts = F.timestamp_millis(epoch)
    typed = F.struct(epoch.alias("epoch_ms"), ts.alias("event_ts"), F.to_date(ts).alias("date"),
                     field(2).alias("province"), field(3).alias("city"), user.alias("user_id"), ad.alias("ad_id"))
    return F.when(epoch.isNotNull() & user.isNotNull() & ad.isNotNull(), typed)


def record_status(value: Column, parsed: Column) -> Column:
    """``parsed``, ``empty`` (null or empty value) or ``malformed``."""
    return (F.when(value.isNull() | (value == ""), F.lit("empty"))
            .when(parsed.isNull(), F.lit("malformed")).otherwise(F.lit("parsed")))


def broker_ts(col: str = "timestamp") -> Column:
    """Broker time (stored without zone, meaning UTC) as a UTC timestamp."""
    return F.col(col).cast("timestamp")


def with_parsed(records: DataFrame) -> DataFrame:
    """Records with their typed fields (``_p``, null when unparsable) and status."""
    p = parsed_click(F.col("value"))
    return (records.withColumn("_p", p)
            .withColumn("status", record_status(F.col("value"), F.col("_p"))))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a redelivered record counts once."""
    return log.dropDuplicates(RECORD_KEY)


def counted_records(log: DataFrame) -> DataFrame:
    """``distinct_records`` with the number of times each was delivered (``copies``)."""
    rest = [c for c in log.columns if c not in RECORD_KEY]
    grouped = log.groupBy(*RECORD_KEY).agg(F.any_value(F.struct(*rest)).alias("_rest"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(*RECORD_KEY, "_rest.*", "copies")


def clicks(log: DataFrame) -> DataFrame:
    """Distinct parsed records (batch) with broker time kept as ``broker_ts``."""
    p = with_parsed(distinct_records(log))
    return p.where(F.col("status") == "parsed").select(
        "partition", "offset", "_p.event_ts", "_p.date", "_p.province", "_p.city", "_p.user_id", "_p.ad_id",
        "_p.epoch_ms", broker_ts().alias("broker_ts"))


def daily_counts(clicks_df: DataFrame) -> DataFrame:
    """Clicks per (date, user, ad), combined map-side."""
    return clicks_df.groupBy("date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def blacklist(counts: DataFrame, threshold: int = 100) -> DataFrame:
    """Distinct users with at least ``threshold`` clicks on one ad in one day."""
    return counts.where(F.col("click_count") >= threshold).select("user_id").distinct()


def clicks_excluding_blacklist(clicks_df: DataFrame, threshold: int = 100) -> DataFrame:
    """Daily clicks and users per ad after removing every listed user."""
    counts = daily_counts(clicks_df)
    kept = counts.join(blacklist(counts, threshold), "user_id", "left_anti")
    # Each remaining row is one user of the ad on that day.
    return kept.groupBy("date", "ad_id").agg(F.sum("click_count").alias("click_count"),
                                             F.count(F.lit(1)).alias("users"))


def delivery_latency(clicks_df: DataFrame, all_records: DataFrame) -> DataFrame:
    """Delay (broker minus event time, ms) per partition, overall and over the
    24 hours up to the table's latest broker time (a one-row aggregate)."""
    latest = all_records.agg(F.max(broker_ts()).alias("_latest"))
    d = (clicks_df.crossJoin(F.broadcast(latest))
         .withColumn("delay", F.unix_millis("broker_ts") - F.col("epoch_ms"))
         .withColumn("recent", F.col("broker_ts") >= F.col("_latest") - F.expr("INTERVAL 24 HOURS")))
    stats = period_stats(d, "partition", "delay", "recent")
    return stats.select("partition", "n", F.col("total").alias("total_ms"), F.col("min").alias("min_ms"),
                        F.col("max").alias("max_ms"), F.col("mean").alias("mean_ms"), "recent_n",
                        F.col("recent_mean").alias("recent_mean_ms"))


def top_users_per_ad(clicks_df: DataFrame, n: int = 3) -> DataFrame:
    """Each ad's ``n`` users with most clicks (ties by user id), ranked; the top-n filter plans as a
    WindowGroupLimit."""
    pairs = clicks_df.groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("click_count"))
    w = Window.partitionBy("ad_id").orderBy(F.desc("click_count"), F.asc("user_id"))
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("ad_id", "user_id", "click_count", "rank"))


def city_ad_grid(clicks_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Every (city, ad) pair with its click count, zero included. The grid is
    the product of the city dimension and the distinct ads; the planner
    broadcasts the smaller side where its size allows it."""
    ads = clicks_df.select("ad_id").distinct()
    counts = (clicks_df.join(cities.select("city_id", F.col("city_name").alias("city")), "city")
              .groupBy("city_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count")))
    grid = ads.crossJoin(cities.select("city_id"))
    return (grid.join(counts, ["city_id", "ad_id"], "left")
            .select("city_id", "ad_id", F.coalesce("click_count", F.lit(0)).alias("click_count")))


def daily_reach_approx(clicks_df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (date, ad)."""
    return clicks_df.groupBy("date", "ad_id").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
