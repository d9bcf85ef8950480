"""Queries and bulk changes on the versioned cell table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import cells as ops
from clicklens.operators.cells import ValueCondition
from clicklens.operators import traffic as traffic_ops
from clicklens.session import checkpointed, fresh_dir
from clicklens.sources.tables import read_table

USER_FIELDS = ["username", "name", "age", "professional", "city", "sex"]
DEFAULT_IMPORT_TS = 1711929600000
DEFAULT_CONDITIONS = (ValueCondition("info", "mode", "equal", "fwd"),)


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cells")


def write_cell_table(df: DataFrame, path: str) -> DataFrame:
    """Write cells sorted by key within each file and read the table back."""
    df.sortWithinPartitions("row_key", "family", "qualifier").write.mode("overwrite").parquet(path)
    df.sparkSession.catalog.refreshByPath(path)
    return df.sparkSession.read.parquet(path).select(*ops.CELL)


def sorted_cells_export(spark: SparkSession, root: str, parts: int = 16, target: str | None = None) -> DataFrame:
    """Every cell, in key order, written as at most ``parts`` files with
    disjoint increasing key ranges, each file sorted. Range partitioning by
    row key alone keeps each row key in one file."""
    target = target or fresh_dir(spark, "sorted-cells")
    order = [F.asc("row_key"), F.asc("family"), F.asc("qualifier"), F.desc("ts")]
    laid = checkpointed(_cells(spark, root).repartitionByRange(parts, "row_key").sortWithinPartitions(*order))
    laid.write.mode("overwrite").parquet(target)
    return laid


def cells_bulk_import(spark: SparkSession, root: str, import_ts: int = DEFAULT_IMPORT_TS,
                      target: str | None = None) -> DataFrame:
    """User rows unpivoted into cells, one per non-null field, written as a cell table."""
    users = read_table(spark, root, "user_info")
    cells = ops.cells_from_rows(users, "user_id", USER_FIELDS, import_ts)
    return write_cell_table(cells, target or fresh_dir(spark, "user-cells"))


def cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """The newest info cells of each call record as one typed wide row."""
    return ops.cells_to_rows(_cells(spark, root))


def cells_latest(spark: SparkSession, root: str, versions: int = 1, min_ts: int | None = None,
                 max_ts: int | None = None, at_ts: int | None = None) -> DataFrame:
    """The newest ``versions`` versions of every cell, optionally within a time range."""
    return ops.cells_latest(_cells(spark, root), versions, min_ts, max_ts, at_ts)


def cells_upsert(spark: SparkSession, root: str, max_versions: int = 3, target: str | None = None) -> DataFrame:
    """Merge the write batch into the table and write a new table version."""
    merged = ops.cells_upsert(_cells(spark, root), read_table(spark, root, "cell_puts"), max_versions)
    return write_cell_table(merged, target or fresh_dir(spark, "cells-version"))


def cells_get(spark: SparkSession, root: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Cells of the given keys; by default of every row the write batch touches."""
    cells = _cells(spark, root)
    if keys is None:
        keys = read_table(spark, root, "cell_puts").select("row_key").distinct()
    return ops.cells_get(cells, keys)


def cells_scan(spark: SparkSession, root: str, start: str | None = "138", stop: str | None = "139",
               families: Sequence[str] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct cells with ``start <= row_key < stop``, optionally narrowed to families or columns."""
    return ops.cells_scan(_cells(spark, root), start, stop, families, columns)


def cells_filter_key(spark: SparkSession, root: str, op: str = "prefix", pattern: str = "139") -> DataFrame:
    """Distinct cells whose row key passes a prefix, comparison, substring or regular-expression test."""
    return ops.cells_filter_key(_cells(spark, root), op, pattern)


def cells_filter_value(spark: SparkSession, root: str,
                       conditions: Sequence[ValueCondition] = DEFAULT_CONDITIONS,
                       mode: str = "AND", keep_missing: bool = True) -> DataFrame:
    """All cells of the rows whose newest values pass the conditions."""
    return ops.rows_matching(_cells(spark, root), conditions, mode, keep_missing)


def cells_filter_column(spark: SparkSession, root: str, families: Sequence[str] | None = ("ext",),
                        qualifier_prefixes: Sequence[str] | None = ("tag_",)) -> DataFrame:
    """Distinct cells of the given families whose qualifier starts with one of the prefixes."""
    return ops.cells_filter_column(_cells(spark, root), families, qualifier_prefixes)


def cells_page(spark: SparkSession, root: str, after: str | None = None, size: int = 10,
               conditions: Sequence[ValueCondition] | None = None, mode: str = "AND",
               keep_missing: bool = True) -> DataFrame:
    """All cells of the next ``size`` rows after ``after`` in key order."""
    return ops.cells_page(_cells(spark, root), after, size, conditions, mode, keep_missing)


def cells_delete(spark: SparkSession, root: str, keys: Sequence[str] | None = None,
                 column: tuple[str, str] | None = None, target: str | None = None) -> DataFrame:
    """Delete rows (by default every row the write batch touches) and write
    the remaining cells as the new table."""
    cells = _cells(spark, root)
    if keys is None:
        keys = read_table(spark, root, "cell_puts").select("row_key").distinct()
    return write_cell_table(ops.cells_delete(cells, keys, column), target or fresh_dir(spark, "cells-version"))


def cells_purge(spark: SparkSession, root: str, start_ts: int = 1709251200000, end_ts: int = 1709856000000,
                target: str | None = None) -> DataFrame:
    """Retention purge (default: rows touched in the first week of March
    2024); the remaining cells are written as the new table."""
    return write_cell_table(ops.cells_purge(_cells(spark, root), start_ts, end_ts),
                            target or fresh_dir(spark, "cells-version"))


def cells_salt_keys(spark: SparkSession, root: str, split_points: Sequence[str] | None = None,
                    target: str | None = None) -> DataFrame:
    """Salted keys, written as one folder per key range (16 by the first hex
    digit, or by split points), sorted by key within each file. Range
    partitioning keeps the writers balanced however large a range is."""
    target = store_salted(_cells(spark, root), target or fresh_dir(spark, "salted-cells"), split_points)
    return spark.read.parquet(target).select(*ops.CELL)


def store_salted(cells: DataFrame, target: str, split_points: Sequence[str] | None = None) -> str:
    """Write ``cells`` under salted keys into folders ``key_range=<n>``."""
    laid = (ops.cells_salt_keys(cells).withColumn("key_range", ops.salt_range(F.col("row_key"), split_points))
            .repartitionByRange("row_key").sortWithinPartitions("key_range", "row_key"))
    laid.write.mode("overwrite").partitionBy("key_range").parquet(target)
    return target


def cells_salted_get(spark: SparkSession, root: str, keys: Sequence[str] | None = None, table: str | None = None) -> DataFrame:
    """Cells of the given original keys (by default of every row the write
    batch touches) from a table stored under salted keys; without ``table``,
    the cells are stored so first."""
    table = table or store_salted(_cells(spark, root), fresh_dir(spark, "salted-cells"))
    if keys is None:
        wanted = read_table(spark, root, "cell_puts")
    else:
        wanted = spark.createDataFrame([(key,) for key in keys], "row_key string")
    return ops.salted_get(spark.read.parquet(table), wanted)


def cells_compare(spark: SparkSession, root: str, left: str = "cells", right: str = "cell_puts") -> DataFrame:
    """Every coordinate on which two cell tables disagree."""
    return ops.cells_compare(read_table(spark, root, left), read_table(spark, root, right))


def _write_index(entries: DataFrame, path: str) -> DataFrame:
    """Write index entries sorted by index key and read them back."""
    entries.orderBy("index_key").write.mode("overwrite").parquet(path)
    entries.sparkSession.catalog.refreshByPath(path)
    return entries.sparkSession.read.schema(entries.schema).parquet(path)


def write_cells(cells: DataFrame, index: DataFrame, puts: DataFrame, target: str, max_versions: int = 3) -> DataFrame:
    """Merge a batch of writes into a table and its stored index.

    The new versions go to ``<target>/cells`` and ``<target>/index``; the old
    ones stay as they are, so a run that fails is simply repeated. Returns the
    index, with the entry that each row had before.
    """
    write_cell_table(ops.cells_upsert(cells, puts, max_versions), f"{target}/cells")
    return _write_index(ops.updated_index(index, puts), f"{target}/index")


def cells_write_job(spark: SparkSession, root: str, max_versions: int = 3, target: str | None = None) -> DataFrame:
    """The write batch merged into the cell table and its stored phone index."""
    cells = _cells(spark, root)
    index = _write_index(ops.index_entries(cells), fresh_dir(spark, "call-index"))
    after = write_cells(cells, index, read_table(spark, root, "cell_puts"), target or fresh_dir(spark, "cells-version"), max_versions)
    return after.select("row_key", "index_key", "previous_key")


def cells_versions_between(spark: SparkSession, root: str, start_ts: int = 1709251200000,
                           end_ts: int = 1709856000000) -> DataFrame:
    """Every distinct version of every cell written from ``start_ts`` until
    just before ``end_ts``, to audit a batch of writes."""
    return ops.distinct_cells(_cells(spark, root).where((F.col("ts") >= start_ts) & (F.col("ts") < end_ts)))


def cells_filter_family(spark: SparkSession, root: str, prefix: str = "inf") -> DataFrame:
    """Distinct cells of the families whose name starts with ``prefix``."""
    return ops.distinct_cells(_cells(spark, root).where(F.col("family").startswith(prefix)))


def phone_call_bills(spark: SparkSession, root: str) -> DataFrame:
    """Calls, talk time and price per phone and month, from the newest values
    of each call record. A missing talk time or price adds nothing."""
    calls = ops.cells_to_rows(_cells(spark, root)).where(F.instr("row_key", "_") > 0)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return calls.groupBy(
        F.substring_index("row_key", "_", 1).alias("phone"),
        F.expr("substring(row_key, instr(row_key, '_') + 1, 6)").alias("month")).agg(
        F.count("*").alias("calls"), total("talktime"), total("price"))


def cells_copy(spark: SparkSession, root: str, columns: Sequence[str] = ("info:area", "info:price"),
               target: str | None = None) -> DataFrame:
    """Distinct cells of the chosen families or columns, written to a new cell table."""
    copied = ops.cells_copy(_cells(spark, root), columns)
    return write_cell_table(copied, target or fresh_dir(spark, "cells-copy"))


def cells_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows, columns and cells, and stored rows of the cell table."""
    return ops.cells_count(_cells(spark, root))


def cells_secondary_index(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the phone-and-time index, written sorted by index key."""
    index = ops.secondary_index(_cells(spark, root))
    target = target or fresh_dir(spark, "call-index")
    index.orderBy("index_key").write.mode("overwrite").parquet(target)
    spark.catalog.refreshByPath(target)
    return spark.read.parquet(target)


def phone_traffic_calls_outer(spark: SparkSession, root: str) -> DataFrame:
    """Traffic totals and call counts per phone, full outer joined."""
    totals = traffic_ops.traffic_totals(traffic_ops.parse_traffic(read_table(spark, root, "traffic_log")))
    calls = ops.call_counts(_cells(spark, root))
    return (totals.select("phone", F.col("total").alias("total_bytes"))
            .join(calls, "phone", "full").select("phone", "total_bytes", "call_count"))


# Check SQL (DuckDB): the tests compare the queries above with it.

DISTINCT_CELLS = "SELECT DISTINCT row_key, family, qualifier, ts, value FROM cells"

SORTED_CELLS_EXPORT_SQL = "SELECT * FROM cells ORDER BY row_key, family, qualifier, ts DESC"

CELLS_BULK_IMPORT_SQL = " UNION ALL ".join(
    f"SELECT CAST(user_id AS VARCHAR) AS row_key, 'info' AS family, '{c}' AS qualifier, "
    f"CAST({DEFAULT_IMPORT_TS} AS BIGINT) AS ts, CAST({c} AS VARCHAR) AS value FROM user_info WHERE {c} IS NOT NULL"
    for c in USER_FIELDS)

CELLS_TO_ROWS_SQL = """
WITH i AS (SELECT * FROM cells WHERE family = 'info'),
n AS (SELECT row_key, qualifier, arg_max(value, ts) AS v FROM i GROUP BY row_key, qualifier),
w AS (SELECT row_key,
             max(v) FILTER (WHERE qualifier = 'area') AS area, max(v) FILTER (WHERE qualifier = 'active') AS active,
             max(v) FILTER (WHERE qualifier = 'phone') AS phone, max(v) FILTER (WHERE qualifier = 'talktime') AS talktime,
             max(v) FILTER (WHERE qualifier = 'mode') AS mode, max(v) FILTER (WHERE qualifier = 'price') AS price
      FROM n GROUP BY row_key)
SELECT row_key, area,
       CASE WHEN regexp_full_match(trim(active), '[+-]?[0-9]+') THEN TRY_CAST(trim(active) AS INTEGER) END AS active,
       phone,
       CASE WHEN regexp_full_match(trim(talktime), '[+-]?[0-9]+') THEN TRY_CAST(trim(talktime) AS BIGINT) END AS talktime,
       mode,
       CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(trim(price) AS DOUBLE) END AS price
FROM w"""

CELLS_LATEST_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn
  FROM ({DISTINCT_CELLS})) WHERE rn <= 1"""

CELLS_UPSERT_SQL = """
WITH p AS (SELECT DISTINCT row_key, family, qualifier, ts, value FROM cell_puts),
s AS (SELECT DISTINCT * FROM cells c WHERE NOT EXISTS (
        SELECT 1 FROM p WHERE p.row_key = c.row_key AND p.family = c.family AND p.qualifier = c.qualifier AND p.ts = c.ts)),
u AS (SELECT * FROM p UNION ALL SELECT row_key, family, qualifier, ts, value FROM s)
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn FROM u) WHERE rn <= 3"""

CELLS_GET_SQL = f"SELECT * FROM ({DISTINCT_CELLS}) WHERE row_key IN (SELECT row_key FROM cell_puts)"

CELLS_DELETE_SQL = f"SELECT * FROM ({DISTINCT_CELLS}) WHERE row_key NOT IN (SELECT row_key FROM cell_puts)"

CELLS_SCAN_SQL = f"SELECT * FROM ({DISTINCT_CELLS}) WHERE row_key >= '138' AND row_key < '139'"

CELLS_FILTER_KEY_SQL = f"SELECT * FROM ({DISTINCT_CELLS}) WHERE starts_with(row_key, '139')"

CELLS_FILTER_VALUE_SQL = f"""
WITH m AS (SELECT row_key, arg_max(value, ts) AS v FROM cells WHERE family = 'info' AND qualifier = 'mode' GROUP BY row_key)
SELECT d.* FROM ({DISTINCT_CELLS}) d LEFT JOIN m USING (row_key) WHERE m.v IS NULL OR m.v = 'fwd'"""

CELLS_FILTER_COLUMN_SQL = f"SELECT * FROM ({DISTINCT_CELLS}) WHERE family = 'ext' AND starts_with(qualifier, 'tag_')"

CELLS_PAGE_SQL = f"""
SELECT * FROM ({DISTINCT_CELLS}) WHERE row_key IN (SELECT DISTINCT row_key FROM cells ORDER BY row_key LIMIT 10)"""

CELLS_PURGE_SQL = f"""
SELECT * FROM ({DISTINCT_CELLS}) WHERE row_key NOT IN (
  SELECT row_key FROM cells WHERE ts >= 1709251200000 AND ts < 1709856000000)"""

CELLS_SALT_KEYS_SQL = f"""
SELECT upper(substr(md5(row_key), 1, 8)) || '_' || row_key AS row_key, family, qualifier, ts, value
FROM ({DISTINCT_CELLS})"""

CELLS_COPY_SQL = f"""
SELECT * FROM ({DISTINCT_CELLS}) WHERE (family || ':' || qualifier) IN ('info:area', 'info:price')"""

CELLS_COUNT_SQL = """
SELECT count(DISTINCT row_key) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT row_key, family, qualifier FROM cells)) AS columns,
       (SELECT count(*) FROM (SELECT DISTINCT row_key, family, qualifier, ts FROM cells)) AS cells,
       count(*) AS stored
FROM cells"""

CELLS_SECONDARY_INDEX_SQL = """
SELECT arg_max(value, ts) || '_' || substr(row_key, strpos(row_key, '_') + 1) AS index_key, row_key
FROM cells WHERE family = 'info' AND qualifier = 'phone' AND strpos(row_key, '_') > 0 GROUP BY row_key"""


def _phone_traffic_calls_outer_sql() -> str:
    from clicklens.plans.traffic import TRAFFIC_TOTALS_JOB_SQL
    return f"""
WITH t AS ({TRAFFIC_TOTALS_JOB_SQL}),
c AS (SELECT split_part(row_key, '_', 1) AS phone, count(DISTINCT row_key) AS call_count FROM cells GROUP BY 1)
SELECT coalesce(t.phone, c.phone) AS phone, t.total AS total_bytes, c.call_count
FROM t FULL OUTER JOIN c ON t.phone = c.phone"""


PHONE_TRAFFIC_CALLS_OUTER_SQL = _phone_traffic_calls_outer_sql()

CELLS_VERSIONS_BETWEEN_SQL = """
SELECT DISTINCT row_key, family, qualifier, ts, value FROM cells WHERE ts >= 1709251200000 AND ts < 1709856000000
"""

CELLS_FILTER_FAMILY_SQL = """
SELECT DISTINCT row_key, family, qualifier, ts, value FROM cells WHERE starts_with(family, 'inf')
"""

CELLS_SALTED_GET_SQL = """
SELECT DISTINCT row_key, upper(substr(md5(row_key), 1, 8)) || '_' || row_key AS salted_key, family, qualifier, ts, value
FROM cells WHERE row_key IN (SELECT row_key FROM cell_puts)"""

CELLS_COMPARE_SQL = """
WITH l AS (SELECT DISTINCT row_key, family, qualifier, ts, value FROM cells),
r AS (SELECT DISTINCT row_key, family, qualifier, ts, value FROM cell_puts)
SELECT row_key, family, qualifier, ts,
       CASE WHEN r.value IS NULL THEN 'only_left' WHEN l.value IS NULL THEN 'only_right' ELSE 'differs' END AS status,
       l.value AS left_value, r.value AS right_value
FROM l FULL JOIN r USING (row_key, family, qualifier, ts) WHERE l.value IS DISTINCT FROM r.value"""

CELLS_WRITE_JOB_SQL = f"""
WITH b AS ({CELLS_SECONDARY_INDEX_SQL}),
a AS ({CELLS_SECONDARY_INDEX_SQL.replace("FROM cells", f"FROM ({CELLS_UPSERT_SQL})")})
SELECT a.row_key, a.index_key, b.index_key AS previous_key FROM a LEFT JOIN b USING (row_key)"""
