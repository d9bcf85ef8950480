"""Line streams and per-micro-batch word counts.

``stream_lines`` opens a stream of text lines from a socket, Kafka (when its
connector is on the classpath) or a spool folder of text files; the word
count runs on each micro-batch separately, not cumulatively, and writes each
batch's counts to its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions.text import words


def stream_lines(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """A ``value`` column of lines from ``source``: ``socket`` (host, port),
    ``kafka`` (kafka.bootstrap.servers, subscribe) or ``text`` (path)."""
    if source == "text":
        path = options.pop("path")
        return spark.readStream.options(**options).text(path)
    reader = spark.readStream.format(source).options(**options)
    df = reader.load()
    if source == "kafka":
        df = df.select(F.col("value").cast("string").alias("value"))
    return df.select("value")


def lines_of(texts: DataFrame, text: str = "text") -> DataFrame:
    """Split text documents into lines (``value``)."""
    return texts.select(F.explode(F.split(F.col(text), "\n")).alias("value"))


def start_batch_word_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each micro-batch to ``out_dir/batch_id=<b>``; a replayed
    batch overwrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(F.explode(words(F.col("value"))).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
