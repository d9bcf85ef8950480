"""Streaming word counts over the document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.session import fresh_dir
from clicklens.sources.tables import SCHEMAS, stream_table
from clicklens.streaming.text_lines import lines_of, start_batch_word_counts, stream_lines


def stream_word_count(spark: SparkSession, root: str, feed_dir: str | None = None) -> DataFrame:
    """Per-micro-batch word counts of the document lines, read as a stream of
    the table or of the files in ``feed_dir`` (one per trigger); returns
    (batch_id, word, n)."""
    if feed_dir:
        docs = spark.readStream.schema(SCHEMAS["documents"]).option("maxFilesPerTrigger", "1").parquet(feed_dir)
    else:
        docs = stream_table(spark, root, "documents")
    return _counted(spark, lines_of(docs))


def text_folder_word_count(spark: SparkSession, folder: str, max_files: int = 1000) -> DataFrame:
    """Per-micro-batch word counts of a folder that text files are dropped
    into, at most ``max_files`` files a batch; returns (batch_id, word, n)."""
    return _counted(spark, stream_lines(spark, "text", path=folder, maxFilesPerTrigger=str(max_files)))


def _counted(spark: SparkSession, lines: DataFrame) -> DataFrame:
    run = fresh_dir(spark, "stream-words")
    start_batch_word_counts(lines, f"{run}/counts", f"{run}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/counts").select("batch_id", "word", "n")
