"""Streaming reports on ad clicks: clicks per minute with a rolling hour, and
the most-clicked ads of each province and day.

The counts are running aggregations without a watermark, so a click counts
however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.streaming.ad_clicks import parse_stream, parsed_clicks, use_rocksdb_state
from clicklens.streaming.keyed_log import KeyedLog


def minute_log(path: str) -> KeyedLog:
    """The stored clicks per ad and minute."""
    return KeyedLog(path, "ad_id bigint, minute timestamp, click_count bigint", ["ad_id", "minute"], day="minute")


def start_minute_counts(feed: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                        dedupe_delay: str | None = None, compact_every: int = 50) -> StreamingQuery:
    """Running clicks per ad and minute of the event time, kept in ``minute_log(out_dir)``."""
    use_rocksdb_state(feed.sparkSession)
    log = minute_log(out_dir)
    counts = parsed_clicks(parse_stream(feed, dedupe_delay)).groupBy(
        "ad_id", F.date_trunc("minute", "event_ts").alias("minute")).agg(F.count("*").alias("click_count"))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id, compact_every))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def click_trend(minute_counts: DataFrame, minutes: int = 60) -> DataFrame:
    """``minute_counts`` with ``hour_count``: the ad's clicks in the
    ``minutes`` minutes that end with the row's own. The window ranges over
    time, so minutes without clicks need no rows, and it holds one row per
    minute however many clicks an ad has."""
    recent = Window.partitionBy("ad_id").orderBy(F.unix_seconds("minute")).rangeBetween(-60 * (minutes - 1), 0)
    return minute_counts.select("ad_id", "minute", "click_count", F.sum("click_count").over(recent).alias("hour_count"))


REGION = ["date", "province"]


def region_log(state_dir: str) -> KeyedLog:
    """The stored clicks per date, province, city and ad."""
    return KeyedLog(f"{state_dir}/counts", "date date, province string, city string, ad_id bigint, click_count bigint",
                    [*REGION, "city", "ad_id"])


def top_log(state_dir: str) -> KeyedLog:
    """The stored top list of each date and province."""
    return KeyedLog(f"{state_dir}/top", "date date, province string, "
                    "ads array<struct<rank: int, ad_id: bigint, click_count: bigint>>", REGION)


def top_ads(city_counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` ads with most clicks over all cities of each date and
    province, ties by ``ad_id``, as one short list per row."""
    order = Window.partitionBy(*REGION).orderBy(F.desc("click_count"), "ad_id")
    ranked = (city_counts.groupBy(*REGION, "ad_id").agg(F.sum("click_count").alias("click_count"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n))
    return ranked.groupBy(*REGION).agg(F.array_sort(F.collect_list(F.struct("rank", "ad_id", "click_count"))).alias("ads"))


def start_region_tops(feed: DataFrame, state_dir: str, checkpoint: str, n: int = 3, trigger: dict | None = None,
                      dedupe_delay: str | None = None, compact_every: int = 50) -> StreamingQuery:
    """Running clicks per date, province, city and ad in ``region_log``, and
    in ``top_log`` the top ``n`` ads of every date and province.

    A micro-batch ranks only the dates and provinces that it touches, from all
    their cities' counts after it. A replayed batch writes the same again.
    """
    spark = feed.sparkSession
    use_rocksdb_state(spark)
    counts, tops = region_log(state_dir), top_log(state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        counts.write(batch, batch_id, compact_every)
        touched = counts.changed(spark, batch_id).select(*REGION).distinct()
        now = counts.current(spark, batch_id, counts.months(touched)).join(touched, REGION, "left_semi")
        tops.write(top_ads(now, n), batch_id, compact_every)

    running = parsed_clicks(parse_stream(feed, dedupe_delay)).groupBy(*REGION, "city", "ad_id").agg(
        F.count("*").alias("click_count"))
    return (running.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
