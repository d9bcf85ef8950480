"""Shared-folder tables that cut the lineage of multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklens.session import fresh_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once as Parquet into a new folder below the shared
    results root and read it back, so later steps and lost executors re-read
    files instead of recomputing the plan."""
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
