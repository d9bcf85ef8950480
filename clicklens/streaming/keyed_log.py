"""A table with one current row per key, kept up to date by micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_present(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None before its first write."""
    try:
        spark.catalog.refreshByPath(path)
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


class KeyedLog:
    """Each micro-batch writes the new rows of the keys that it changed to
    ``<path>/batch_id=<b>``, and now and then all current rows go to
    ``<path>-snapshots/upto=<b>``. The current row of a key is its newest one
    since the last snapshot. A replayed batch overwrites its own folders.

    Folders are divided by the month of the column ``day``, so that a batch
    reads only the months it touches.
    """

    def __init__(self, path: str, schema: str, keys: Sequence[str], day: str = "date"):
        self.path, self.schema, self.keys, self.day = path.rstrip("/"), schema, list(keys), day
        names = T._parse_datatype_string(schema).names
        self.values = [name for name in names if name not in self.keys]

    def _save(self, rows: DataFrame, folder: str) -> None:
        (rows.withColumn("month", F.date_format(self.day, "yyyy-MM"))
         .write.mode("overwrite").partitionBy("month").parquet(folder))

    def months(self, rows: DataFrame) -> list[str]:
        """Months of ``rows``: at most twelve for each of 9999 years."""
        return [r[0] for r in rows.select(F.date_format(self.day, "yyyy-MM")).distinct().collect()]

    def write(self, rows: DataFrame, batch_id: int, compact_every: int = 50) -> None:
        """Store what a batch changed; every ``compact_every`` batches (0:
        never) write a snapshot too."""
        self._save(rows, f"{self.path}/batch_id={batch_id}")
        if compact_every and batch_id % compact_every == compact_every - 1:
            self._save(self.current(rows.sparkSession, batch_id), f"{self.path}-snapshots/upto={batch_id}")

    def changed(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, batch_id: int | None = None, months: Sequence[str] | None = None) -> DataFrame:
        """The current row of each key, or the row it had after ``batch_id``;
        with ``months``, of these months only."""
        log = read_if_present(spark, self.path, f"{self.schema}, batch_id int, month string")
        if log is None:
            return spark.createDataFrame([], self.schema)
        snapshots = read_if_present(spark, f"{self.path}-snapshots", f"{self.schema}, upto int, month string")
        if batch_id is not None:
            log = log.where(F.col("batch_id") <= batch_id)
            snapshots = snapshots and snapshots.where(F.col("upto") < batch_id)
        upto = snapshots and snapshots.agg(F.max("upto")).first()[0]
        if upto is not None:
            log = log.where(F.col("batch_id") > upto).unionByName(
                snapshots.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id"))
        if months is not None:
            log = log.where(F.col("month").isin(list(months)))
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), "batch_id").alias("_newest"))
        return newest.select(*self.keys, "_newest.*")
