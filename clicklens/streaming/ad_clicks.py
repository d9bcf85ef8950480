"""Streaming ad-click jobs: parse, running daily counts, blacklist
detection and the blacklist feedback loop.

Every sink writes ``<dir>/batch_id=<b>`` folders in overwrite mode, so a
replayed micro-batch changes nothing. Running counts from Spark-managed state
are absolute, so the current value of a key is its row in the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.operators import ads
from clicklens.session import checkpointed
from clicklens.sources.tables import SCHEMAS
from clicklens.streaming.keyed_log import KeyedLog, read_if_present

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless configured otherwise."""
    if not spark.conf.get(STATE_STORE_CONF, None) or \
            spark.conf.get(STATE_STORE_CONF).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def read_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The click feed as a stream of parquet files in ``folder`` (optionally
    only the names matching ``file_glob``), with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["ad_click_log"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def parse_stream(feed: DataFrame, dedupe_delay: str | None = None) -> DataFrame:
    """Distinct records with their parse status and typed fields.

    Without ``dedupe_delay`` every record key is remembered (exact over any
    replay distance). With it, keys are forgotten once broker time has moved
    ``dedupe_delay`` past them; a redelivered record keeps its broker time,
    so this stays exact for redeliveries within that delay.
    """
    if dedupe_delay:
        f = feed.withColumn("_broker", ads.broker_ts()).withWatermark("_broker", dedupe_delay)
        distinct = f.dropDuplicatesWithinWatermark(ads.RECORD_KEY).drop("_broker")
    else:
        distinct = feed.dropDuplicates(ads.RECORD_KEY)
    return ads.with_parsed(distinct)


def parsed_clicks(parsed: DataFrame) -> DataFrame:
    """Typed click columns of the parsed records."""
    return parsed.where(F.col("status") == "parsed").select(
        "partition", "offset", "_p.event_ts", "_p.date", "_p.province", "_p.city", "_p.user_id", "_p.ad_id")


def start_parse(feed: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str,
                trigger: dict | None = None, dedupe_delay: str | None = None) -> StreamingQuery:
    """Parsed rows to ``out_dir`` and unparsable records, unchanged with their
    status, to ``quarantine_dir``; one folder per micro-batch in each."""
    use_rocksdb_state(feed.sparkSession)
    parsed = parse_stream(feed, dedupe_delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed_clicks(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        (batch.where(F.col("status") != "parsed").drop("_p")
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}"))
        batch.unpersist()

    return (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def running_counts(feed: DataFrame, watermark: str | None = None, dedupe_delay: str | None = None) -> DataFrame:
    """Running clicks per (date, user, ad) as a streaming aggregation.

    Without a watermark, state is kept for every day and late records count
    whenever they arrive. With one, the day is a tumbling event-time window,
    so state of days behind the watermark is dropped along with later
    records for them.
    """
    clicks = parsed_clicks(parse_stream(feed, dedupe_delay))
    if watermark:
        return (clicks.withWatermark("event_ts", watermark)
                .groupBy(F.window("event_ts", "1 day").alias("w"), "user_id", "ad_id")
                .agg(F.count(F.lit(1)).alias("click_count"))
                .select(F.to_date(F.col("w.start")).alias("date"), "user_id", "ad_id", "click_count"))
    return clicks.groupBy("date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def start_running_counts(feed: DataFrame, out_dir: str, checkpoint: str, watermark: str | None = None,
                         trigger: dict | None = None, dedupe_delay: str | None = None,
                         compact_every: int = 50) -> StreamingQuery:
    """Updated counts of each micro-batch to ``out_dir/batch_id=<b>``. Every
    ``compact_every`` batches, all current counts go to a snapshot beside
    ``out_dir``, so readers need only the batches after it."""
    use_rocksdb_state(feed.sparkSession)
    log = daily_log(out_dir)
    return (running_counts(feed, watermark, dedupe_delay).writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id, compact_every))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


KEY = ["date", "user_id", "ad_id"]


def daily_log(path: str) -> KeyedLog:
    """The stored clicks per date, user and ad."""
    return KeyedLog(path, "date date, user_id bigint, ad_id bigint, click_count bigint", KEY)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count of each key, from the newest snapshot and the batches after it."""
    return daily_log(out_dir).current(spark)


def start_blacklist(feed: DataFrame, out_dir: str, checkpoint: str, threshold: int = 100,
                    trigger: dict | None = None, dedupe_delay: str | None = None) -> StreamingQuery:
    """Users crossing ``threshold`` clicks on one ad in one day, written per
    batch; the blacklist is the distinct users over all batches."""
    use_rocksdb_state(feed.sparkSession)
    flagged = running_counts(feed, dedupe_delay=dedupe_delay).where(F.col("click_count") >= threshold).select("user_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (flagged.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_blacklist(spark: SparkSession, out_dir: str, before_batch: int | None = None) -> DataFrame:
    """Distinct listed users, optionally only those listed by batches before ``before_batch``."""
    bl = spark.read.parquet(out_dir)
    if before_batch is not None:
        bl = bl.where(F.col("batch_id") < before_batch)
    return bl.select("user_id").distinct()


def start_filtered_counts(feed: DataFrame, state_dir: str, checkpoint: str, threshold: int = 100,
                          trigger: dict | None = None, compact_every: int = 50,
                          dedupe_delay: str | None = None) -> StreamingQuery:
    """The blacklist feedback loop.

    Each micro-batch b drops clicks of users listed by batches before b,
    adds the rest to the running counts, and lists users whose count reaches
    ``threshold``. The batch that crosses the threshold still counts; blocking
    starts with the next batch and never expires.

    State: ``counts`` holds the totals, as a log of changes with snapshots
    every ``compact_every`` batches, and ``blacklist/batch_id=`` the users that
    each batch listed. Batch b reads only state of batches before b and its own
    months, and overwrites only folders tagged with b, so a replayed batch is
    harmless.
    """
    spark = feed.sparkSession
    log, blacklist_dir = daily_log(f"{state_dir}/counts"), f"{state_dir}/blacklist"
    clicks = parsed_clicks(parse_stream(feed, dedupe_delay))

    def process(batch: DataFrame, batch_id: int) -> None:
        listed = read_if_present(spark, blacklist_dir)
        if listed is not None:
            earlier = listed.where(F.col("batch_id") < batch_id).select("user_id").distinct()
            batch = batch.join(earlier, "user_id", "left_anti")
        fresh = checkpointed(ads.daily_counts(batch))
        prior = log.current(spark, batch_id - 1, log.months(fresh)).withColumnRenamed("click_count", "prior")
        totals = fresh.join(prior, KEY, "left").select(
            *KEY, (F.col("click_count") + F.coalesce("prior", F.lit(0))).alias("click_count"))
        log.write(totals, batch_id, compact_every)
        (log.changed(spark, batch_id).where(F.col("click_count") >= threshold).select("user_id").distinct()
         .write.mode("overwrite").parquet(f"{blacklist_dir}/batch_id={batch_id}"))

    return (clicks.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def filtered_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current counts of the feedback loop, from the newest snapshot and the batches after it."""
    return daily_log(f"{state_dir}/counts").current(spark)
