"""Writers: the task-tagged result store, tab-separated text and folders per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.session import fresh_dir, shared_dir


def result_path(spark: SparkSession, table: str) -> str:
    return shared_dir(spark, "results", table)


def write_task_result(df: DataFrame, table: str, task_id: int, part: str | None = None) -> str:
    """Store a job result under ``<results>/<table>/task_id=<id>``.

    The task's folder is overwritten as a whole, so a rerun replaces the
    task's earlier rows (also when the new result is empty) and leaves other
    tasks untouched. Jobs that share a table name a ``part`` each, and only
    overwrite their own. Returns the table folder, readable with partition
    discovery.
    """
    spark = df.sparkSession
    base = result_path(spark, table)
    folder = f"{base}/task_id={int(task_id)}" + (f"/part={part}" if part else "")
    df.drop("task_id").write.mode("overwrite").parquet(folder)
    spark.catalog.refreshByPath(base)
    return base


def read_task_result(spark: SparkSession, table: str, task_id: int | None = None) -> DataFrame:
    """Read a stored result with ``task_id`` first; one task's rows when given."""
    df = spark.read.parquet(result_path(spark, table))
    if task_id is not None:
        df = df.where(F.col("task_id") == int(task_id))
    return df.select("task_id", *[c for c in df.columns if c != "task_id"])


def sink_text(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> str:
    """Write rows as separator-joined text lines (nulls as empty fields)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)
    return path


def sink_by_key(df: DataFrame, key: str, path: str, fmt: str = "parquet",
                mode: str = "overwrite", files_per_key: int | None = None) -> str:
    """One output folder per value of ``key`` (``<path>/<key>=<value>``).

    By default each task writes its own rows of every key it holds, with no
    shuffle. With ``files_per_key`` the rows are first clustered by the key
    and a hash of the row into that many groups, so each folder gets about
    ``files_per_key`` files while a key with many rows still spreads over
    several writers.
    """
    if files_per_key:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(int(files_per_key)))
        df = df.repartition(key, salt)
    df.write.mode(mode).partitionBy(key).format(fmt).save(path)
    return path


def sink_bucketed(df: DataFrame, keys: Sequence[str], name: str, buckets: int) -> DataFrame:
    """Store ``df`` as a new table divided by a hash of ``keys`` and sorted by
    them, one file per bucket. Tables with equal keys and number of buckets
    join without a shuffle, as often as they are read."""
    path = fresh_dir(df.sparkSession, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)
