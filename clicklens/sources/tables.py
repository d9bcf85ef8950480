"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its schema spelled out, never inferred, so a
malformed file fails loudly and the parquet scan only decodes the columns a
plan asks for (column pruning) while filters on them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCAN_PARTITIONS_CONF = "clicklens.scan.partitions"
STREAM_BATCH_BYTES = 1 << 30

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CELL_SCHEMA = _schema(("row_key", _S), ("family", _S), ("qualifier", _S), ("ts", _L), ("value", _S))

SCHEMAS: dict[str, T.StructType] = {
    "user_visit_action": _schema(
        ("date", _S), ("user_id", _L), ("session_id", _S), ("page_id", _L), ("action_time", _S),
        ("search_keyword", _S), ("click_category_id", _L), ("click_product_id", _L),
        ("order_category_ids", _S), ("order_product_ids", _S), ("pay_category_ids", _S),
        ("pay_product_ids", _S), ("city_id", _S)),
    "user_info": _schema(
        ("user_id", _L), ("username", _S), ("name", _S), ("age", _I), ("professional", _S),
        ("city", _S), ("sex", _S)),
    "product_info": _schema(("product_id", _L), ("product_name", _S), ("extend_info", _S)),
    "city_info": _schema(("city_id", _L), ("city_name", _S), ("area", _S)),
    "task": _schema(
        ("task_id", _I), ("task_name", _S), ("create_time", _S), ("start_time", _S),
        ("finish_time", _S), ("task_type", _S), ("task_status", _S), ("task_param", _S)),
    "ad_click_log": _schema(
        ("topic", _S), ("partition", _I), ("offset", _L), ("timestamp", T.TimestampNTZType()),
        ("key", _S), ("value", _S)),
    "traffic_log": _schema(("file", _S), ("line", _S)),
    "access_log": _schema(
        ("remote_addr", _S), ("client_mac", _S), ("time_local", _S), ("request", _S),
        ("status", _S), ("body_bytes_sent", _S), ("http_referer", _S), ("http_user_agent", _S)),
    "forum_xml": _schema(("file", _S), ("line", _S)),
    "cells": CELL_SCHEMA,
    "cell_puts": CELL_SCHEMA,
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
        ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", _S)),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
        ("c_mktsegment", _S)),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema.

    All times in these tables are UTC, so the session's time zone is set to
    UTC when it is not already (text times are parsed, and dates and hours
    taken, in the session's zone).
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as a stream, whether it is stored as one file or as a
    folder of files. A micro-batch takes files up to ``STREAM_BATCH_BYTES``,
    and one file at least."""
    # A stream takes a folder or a pattern, but no plain path of a file.
    pattern = table_path(root, f"{{{name}}}")
    return (spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", str(STREAM_BATCH_BYTES))
            .parquet(pattern))


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal a scan over ``partitions`` tasks before CPU-heavy per-row work.

    The number defaults to the setting ``clicklens.scan.partitions``; where
    neither is given, the scan keeps its own splits. Set it for tables stored
    as a few large row groups, which Spark can't split further.
    """
    n = partitions or df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(n)) if n else df
