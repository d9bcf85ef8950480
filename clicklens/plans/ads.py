"""Ad-click queries: streaming jobs over the feed table and batch analytics
over its distinct parsed records."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import ads as ops
from clicklens.session import fresh_dir
from clicklens.sources.tables import read_table, spread, stream_table
from clicklens.streaming import ad_clicks as stream
from clicklens.streaming import ad_reports as reports

FEED_TABLE = "ad_click_log"


def _feed(spark: SparkSession, root: str, feed_dir: str | None, max_files: int | None = None) -> DataFrame:
    if feed_dir:
        return stream.read_feed(spark, feed_dir, max_files_per_trigger=max_files or 1)
    return stream_table(spark, root, FEED_TABLE)


def stream_parse_ad_clicks(spark: SparkSession, root: str, feed_dir: str | None = None) -> DataFrame:
    """Run the parse stream over the whole feed; parsed rows and the
    quarantine are written per micro-batch. Returns the parsed rows."""
    run = fresh_dir(spark, "ad-parse")
    q = stream.start_parse(_feed(spark, root, feed_dir), f"{run}/clicks", f"{run}/quarantine", f"{run}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/clicks").select(*ops.CLICK_COLUMNS)


def stream_ad_click_counts(spark: SparkSession, root: str, watermark: str | None = None,
                           feed_dir: str | None = None, dedupe_delay: str | None = None) -> DataFrame:
    """Running daily counts per user and ad. ``watermark`` bounds the
    counting state by event time; ``dedupe_delay`` bounds the record-key
    state by broker time."""
    run = fresh_dir(spark, "ad-counts")
    stream.start_running_counts(_feed(spark, root, feed_dir), f"{run}/counts", f"{run}/_checkpoint",
                                watermark, dedupe_delay=dedupe_delay).awaitTermination()
    return stream.current_counts(spark, f"{run}/counts")


def stream_restart_ad_counts(spark: SparkSession, root: str, feed_dir: str | None = None,
                             first_batches: int = 1, run_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Running counts from a job stopped after ``first_batches`` micro-batches
    (of ``max_files`` files of ``feed_dir``) and restarted from its checkpoint
    until the feed is read."""
    run = run_dir or fresh_dir(spark, "ad-restart")
    q = stream.start_running_counts(_feed(spark, root, feed_dir, max_files), f"{run}/counts", f"{run}/_checkpoint",
                                    trigger={"processingTime": "100 milliseconds"})
    try:
        while q.isActive:
            progress = q.lastProgress
            if progress is not None and progress["batchId"] >= first_batches - 1:
                break
            q.awaitTermination(0.2)
    finally:
        q.stop()
    stream.start_running_counts(_feed(spark, root, feed_dir, max_files), f"{run}/counts",
                                f"{run}/_checkpoint").awaitTermination()
    return stream.current_counts(spark, f"{run}/counts")


def stream_blacklist(spark: SparkSession, root: str, threshold: int = 100,
                     feed_dir: str | None = None) -> DataFrame:
    """Users reaching ``threshold`` clicks on one ad in one day, detected by a streaming job over the feed."""
    run = fresh_dir(spark, "ad-blacklist")
    stream.start_blacklist(_feed(spark, root, feed_dir), f"{run}/blacklist", f"{run}/_checkpoint",
                           threshold).awaitTermination()
    try:
        return stream.read_blacklist(spark, f"{run}/blacklist")
    except AnalysisException:  # no micro-batch ran: the feed was empty
        return spark.createDataFrame([], "user_id bigint")


def stream_filter_blacklisted(spark: SparkSession, root: str, threshold: int = 100,
                              feed_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Counts of the clicks that passed the blacklist, per (date, user, ad)."""
    run = fresh_dir(spark, "ad-filtered")
    stream.start_filtered_counts(_feed(spark, root, feed_dir, max_files), f"{run}/state", f"{run}/_checkpoint",
                                 threshold).awaitTermination()
    return stream.filtered_counts(spark, f"{run}/state")


def ad_click_realtime_job(spark: SparkSession, root: str, threshold: int = 100,
                          feed_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The whole feedback job; returns the counts with each user's blacklist flag."""
    run = fresh_dir(spark, "ad-realtime")
    stream.start_filtered_counts(_feed(spark, root, feed_dir, max_files), f"{run}/state", f"{run}/_checkpoint",
                                 threshold).awaitTermination()
    counts = stream.filtered_counts(spark, f"{run}/state")
    listed = spark.read.parquet(f"{run}/state/blacklist").select("user_id").distinct().withColumn("blacklisted", F.lit(True))
    return (counts.join(listed, "user_id", "left")
            .select("date", "user_id", "ad_id", "click_count",
                    F.coalesce("blacklisted", F.lit(False)).alias("blacklisted")))


def stream_ad_click_trend(spark: SparkSession, root: str, minutes: int = 60, feed_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Clicks of each ad per minute, and in the hour (``minutes``) that ends
    with it, from a stream over the whole feed."""
    run = fresh_dir(spark, "ad-trend")
    reports.start_minute_counts(_feed(spark, root, feed_dir, max_files), f"{run}/minutes", f"{run}/_checkpoint").awaitTermination()
    return reports.click_trend(reports.minute_log(f"{run}/minutes").current(spark), minutes)


def ad_region_realtime_job(spark: SparkSession, root: str, n: int = 3, feed_dir: str | None = None,
                           max_files: int | None = None, run_dir: str | None = None) -> DataFrame:
    """The ``n`` most-clicked ads of each province and day, kept up to date by
    a stream that also stores the running counts of every city."""
    run = run_dir or fresh_dir(spark, "ad-regions")
    reports.start_region_tops(_feed(spark, root, feed_dir, max_files), f"{run}/state", f"{run}/_checkpoint", n).awaitTermination()
    tops = reports.top_log(f"{run}/state").current(spark)
    return tops.select("date", "province", F.inline("ads")).select("date", "province", "ad_id", "click_count", "rank")


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return ops.clicks(spread(read_table(spark, root, FEED_TABLE)))


def ad_clicks_excluding_blacklist(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Daily clicks and users per ad after removing every user who ever reached the threshold."""
    return ops.clicks_excluding_blacklist(_clicks(spark, root), threshold)


def ad_log_quality_counters(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Feed health counters observed during the pass that writes the parsed
    rows (no second scan): rows, distinct records, parsed, empty, malformed
    and late (broker time more than an hour after event time). All counts are
    taken in the writing stage, so a repeated task of an earlier one adds
    nothing to them."""
    seen = Observation("ad_feed_records")
    recs = ops.with_parsed(ops.counted_records(read_table(spark, root, FEED_TABLE)))
    late = ((F.unix_micros(ops.broker_ts()) - F.unix_micros(F.col("_p.event_ts"))) > 3600 * 1_000_000)
    recs = recs.observe(seen, F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
                        F.count(F.lit(1)).alias("distinct_records"),
                        F.count_if(F.col("status") == "parsed").alias("parsed"),
                        F.count_if(F.col("status") == "empty").alias("empty"),
                        F.count_if(F.col("status") == "malformed").alias("malformed"),
                        F.count_if((F.col("status") == "parsed") & late).alias("late"))
    target = target or fresh_dir(spark, "ad-parsed")
    (recs.where(F.col("status") == "parsed")
     .select("partition", "offset", "_p.event_ts", "_p.date", "_p.province", "_p.city", "_p.user_id", "_p.ad_id")
     .write.mode("overwrite").parquet(target))
    m = seen.get
    row = (m["rows"], m["distinct_records"], m["parsed"], m["empty"], m["malformed"], m["late"])
    return spark.createDataFrame([row], "rows bigint, distinct_records bigint, parsed bigint, empty bigint, "
                                        "malformed bigint, late bigint")


def ad_delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per feed partition: delay statistics of broker time over event time, overall and for the last 24 hours."""
    log = read_table(spark, root, FEED_TABLE)
    return ops.delivery_latency(ops.clicks(log), log)


def top_users_per_ad(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """For each ad, its ``n`` users with the most clicks (ties by user id)."""
    return ops.top_users_per_ad(_clicks(spark, root), n)


def ad_city_grid(spark: SparkSession, root: str) -> DataFrame:
    """Clicks for every pair of city and ad, zero included."""
    return ops.city_ad_grid(_clicks(spark, root), read_table(spark, root, "city_info"))


def ad_daily_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per ad and day."""
    return ops.daily_reach_approx(_clicks(spark, root))


# Check SQL (DuckDB): the tests compare the queries above with it.

PARSED_CLICKS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ad_click_log),
f AS (SELECT *, string_split(regexp_replace(value, ' $', ''), ' ') AS f FROM d),
g AS (
  SELECT *, len(f) = 5 AND list_bool_and(list_transform(f, lambda x: x <> ''))
            AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
            AND regexp_full_match(f[5], '[+-]?[0-9]+') AS ok
  FROM f
)
SELECT "partition", "offset", make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS event_ts,
       CAST(make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS DATE) AS date,
       f[2] AS province, f[3] AS city, TRY_CAST(f[4] AS BIGINT) AS user_id, TRY_CAST(f[5] AS BIGINT) AS ad_id,
       TRY_CAST(f[1] AS BIGINT) AS epoch_ms, "timestamp" AS broker_ts
FROM g WHERE coalesce(ok, false)"""

STREAM_PARSE_AD_CLICKS_SQL = f"""
SELECT "partition", "offset", event_ts, date, province, city, user_id, ad_id FROM ({PARSED_CLICKS_SQL})"""

STREAM_AD_CLICK_COUNTS_SQL = f"""
SELECT date, user_id, ad_id, count(*) AS click_count FROM ({PARSED_CLICKS_SQL}) GROUP BY 1, 2, 3"""

STREAM_BLACKLIST_SQL = f"""
SELECT DISTINCT user_id FROM ({STREAM_AD_CLICK_COUNTS_SQL}) WHERE click_count >= 100"""

AD_CLICKS_EXCLUDING_BLACKLIST_SQL = f"""
WITH c AS ({PARSED_CLICKS_SQL})
SELECT date, ad_id, count(*) AS click_count, count(DISTINCT user_id) AS users FROM c
WHERE user_id NOT IN ({STREAM_BLACKLIST_SQL}) GROUP BY 1, 2"""

AD_LOG_QUALITY_COUNTERS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ad_click_log),
f AS (SELECT *, string_split(regexp_replace(value, ' $', ''), ' ') AS f FROM d),
g AS (
  SELECT *, coalesce(len(f) = 5 AND list_bool_and(list_transform(f, lambda x: x <> ''))
            AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
            AND regexp_full_match(f[5], '[+-]?[0-9]+'), false) AS ok
  FROM f
)
SELECT (SELECT count(*) FROM ad_click_log) AS rows, count(*) AS distinct_records,
       count(*) FILTER (WHERE ok AND coalesce(value, '') <> '') AS parsed,
       count(*) FILTER (WHERE coalesce(value, '') = '') AS empty,
       count(*) FILTER (WHERE NOT ok AND coalesce(value, '') <> '') AS malformed,
       count(*) FILTER (WHERE ok AND coalesce(value, '') <> ''
                        AND epoch_us("timestamp") - TRY_CAST(f[1] AS BIGINT) * 1000 > 3600000000) AS late
FROM g"""

AD_DELIVERY_LATENCY_SQL = f"""
WITH c AS ({PARSED_CLICKS_SQL}),
m AS (SELECT max("timestamp") AS latest FROM ad_click_log),
d AS (SELECT c.*, epoch_ms(broker_ts) - epoch_ms AS delay, broker_ts >= m.latest - INTERVAL 24 HOURS AS recent FROM c, m)
SELECT "partition", count(*) AS n, CAST(sum(delay) AS BIGINT) AS total_ms, min(delay) AS min_ms, max(delay) AS max_ms,
       CAST(trunc(sum(delay) / count(*)) AS BIGINT) AS mean_ms,
       count(*) FILTER (WHERE recent) AS recent_n,
       CAST(trunc(sum(delay) FILTER (WHERE recent) / count(*) FILTER (WHERE recent)) AS BIGINT) AS recent_mean_ms
FROM d GROUP BY 1"""

TOP_USERS_PER_AD_SQL = f"""
WITH p AS (SELECT ad_id, user_id, count(*) AS click_count FROM ({PARSED_CLICKS_SQL}) GROUP BY 1, 2)
SELECT ad_id, user_id, click_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY click_count DESC, user_id) AS rank FROM p)
WHERE rank <= 3"""

AD_CITY_GRID_SQL = f"""
WITH c AS ({PARSED_CLICKS_SQL}),
a AS (SELECT DISTINCT ad_id FROM c),
k AS (SELECT ci.city_id, c.ad_id, count(*) AS n FROM c JOIN city_info ci ON ci.city_name = c.city GROUP BY 1, 2)
SELECT ci.city_id, a.ad_id, coalesce(k.n, 0) AS click_count
FROM city_info ci CROSS JOIN a LEFT JOIN k ON k.city_id = ci.city_id AND k.ad_id = a.ad_id"""

AD_DAILY_REACH_EXACT_SQL = f"""
SELECT date, ad_id, count(DISTINCT user_id) AS users FROM ({PARSED_CLICKS_SQL}) GROUP BY 1, 2"""

STREAM_AD_CLICK_TREND_SQL = f"""
WITH m AS (SELECT ad_id, date_trunc('minute', event_ts) AS minute, count(*) AS click_count FROM ({PARSED_CLICKS_SQL}) GROUP BY 1, 2)
SELECT a.ad_id, a.minute, a.click_count, CAST(sum(b.click_count) AS BIGINT) AS hour_count
FROM m a JOIN m b ON a.ad_id = b.ad_id AND b.minute BETWEEN a.minute - INTERVAL 59 MINUTES AND a.minute
GROUP BY 1, 2, 3"""

AD_REGION_REALTIME_JOB_SQL = f"""
WITH c AS (SELECT date, province, ad_id, count(*) AS click_count FROM ({PARSED_CLICKS_SQL}) GROUP BY 1, 2, 3)
SELECT date, province, ad_id, click_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rank FROM c)
WHERE rank <= 3"""
