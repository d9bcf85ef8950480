"""Mobile traffic queries and the traffic totals job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.operators import traffic as ops
from clicklens.operators.ranking import global_rank
from clicklens.session import checkpointed, fresh_dir
from clicklens.sources.sinks import sink_by_key, sink_text
from clicklens.sources.tables import read_table, spread
from clicklens.sources.text import scan_text
from clicklens.streaming.text_lines import stream_lines
from clicklens.streaming.traffic import daily_traffic_log, start_daily_traffic


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_traffic(spread(read_table(spark, root, "traffic_log")))


def traffic_totals_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Totals per phone, written as phone<TAB>up<TAB>down<TAB>total lines."""
    totals = checkpointed(ops.traffic_totals(_parsed(spark, root)).select("phone", "up", "down", "total"))
    sink_text(totals, target or fresh_dir(spark, "traffic-totals"))
    return totals


def ingest_traffic(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load raw traffic files into a typed table with one folder per day.

    Valid and rejected lines are written in one pass: records to
    ``<target>/kind=valid/date=<day>``, and all other lines, unchanged and with
    their file, to ``<target>/kind=rejected``. A rerun replaces both. Returns
    the records; ``rejected_traffic`` reads the rest.
    """
    target = target or fresh_dir(spark, "traffic")
    lines = ops.typed_traffic(scan_text(spark, folder))
    valid = F.col("record").isNotNull()
    laid = lines.select("file", F.when(~valid, F.col("line")).alias("line"), "record.*",
                        F.when(valid, "valid").otherwise("rejected").alias("kind"))
    laid.write.mode("overwrite").partitionBy("kind", "date").parquet(target)
    columns = T._parse_datatype_string(ops.TYPED).names
    return _traffic_table(spark, target, "valid").select(*columns)


def _traffic_table(spark: SparkSession, target: str, kind: str) -> DataFrame:
    spark.catalog.refreshByPath(target)
    return spark.read.schema(f"{ops.TYPED}, line string, kind string").parquet(target).where(F.col("kind") == kind)


def rejected_traffic(spark: SparkSession, target: str) -> DataFrame:
    """``file, line`` of the lines that ``ingest_traffic`` set aside."""
    return _traffic_table(spark, target, "rejected").select("file", "line")


def stream_daily_traffic(spark: SparkSession, folder: str, max_files: int = 100, run_dir: str | None = None) -> DataFrame:
    """Read the text files of ``folder`` as a stream and keep daily totals per
    phone below ``run_dir`` (a new folder by default). A later run with the
    same ``run_dir`` goes on with the files that have arrived since."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    run = run_dir or fresh_dir(spark, "daily-traffic")
    lines = stream_lines(spark, "text", path=folder, lineSep="\n", maxFilesPerTrigger=str(max_files))
    start_daily_traffic(lines, f"{run}/totals", f"{run}/_checkpoint").awaitTermination()
    return daily_traffic_log(f"{run}/totals").current(spark).withColumn("total", F.col("up") + F.col("down"))


def traffic_ranking(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Phones by total descending (ties by phone), written in rank order."""
    totals = ops.traffic_totals(_parsed(spark, root))
    ranked = global_rank(totals, [F.desc("total"), F.asc("phone")], "rank").select(
        "rank", "phone", "up", "down", "total")
    sink_text(ranked, target or fresh_dir(spark, "traffic-ranking"))
    return ranked


def traffic_by_phone_prefix(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Totals with a prefix bucket, written as one folder per bucket."""
    out = ops.with_prefix_bucket(ops.traffic_totals(_parsed(spark, root))).select(
        "phone", "up", "down", "total", "bucket")
    path = sink_by_key(out, "bucket", target or fresh_dir(spark, "traffic-by-prefix"))
    return spark.read.schema(out.schema).parquet(path)


def phone_region_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct phones and bytes per region of the phone prefix."""
    return ops.region_traffic(_parsed(spark, root)).select("region", "lines", "phones", "up", "down", "total")


def traffic_secondary_sort(spark: SparkSession, root: str) -> DataFrame:
    """Parsed traffic lines by up bytes, then down bytes, both descending."""
    return ops.secondary_sort(_parsed(spark, root))


def traffic_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, non-empty lines, code points, parsed lines and up bytes of the traffic files."""
    return ops.line_totals(read_table(spark, root, "traffic_log"))


# Check SQL (DuckDB): the tests compare the queries above with it.

PARSED_TRAFFIC_SQL = """
WITH f AS (
  SELECT list_filter(string_split(regexp_replace(line, '\\r$', ''), '\t'), lambda x: x <> '') AS f FROM traffic_log
), g AS (
  SELECT f[2] AS phone,
         CASE WHEN regexp_full_match(trim(f[len(f) - 2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[len(f) - 2]) AS BIGINT) END AS up,
         CASE WHEN regexp_full_match(trim(f[len(f) - 1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[len(f) - 1]) AS BIGINT) END AS down
  FROM f WHERE len(f) >= 9
)
SELECT phone, up, down FROM g WHERE up IS NOT NULL AND down IS NOT NULL"""

TRAFFIC_TOTALS_JOB_SQL = f"""
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ({PARSED_TRAFFIC_SQL}) GROUP BY phone"""

TRAFFIC_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, phone) AS rank, phone, up, down, total
FROM ({TRAFFIC_TOTALS_JOB_SQL}) ORDER BY rank"""

TRAFFIC_BY_PHONE_PREFIX_SQL = f"""
SELECT *, CAST(CASE substr(phone, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
                                       WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS bucket
FROM ({TRAFFIC_TOTALS_JOB_SQL})"""

PHONE_REGION_TRAFFIC_SQL = f"""
SELECT region, count(*) AS lines, count(DISTINCT phone) AS phones, CAST(sum(up) AS BIGINT) AS up,
       CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM (SELECT *, CASE substr(phone, 1, 3) WHEN '136' THEN 'beijing' WHEN '137' THEN 'tianji'
                     WHEN '138' THEN 'nanjing' WHEN '139' THEN 'shanghai' WHEN '188' THEN 'toyoko'
                     ELSE 'huoxing' END AS region FROM ({PARSED_TRAFFIC_SQL}))
GROUP BY region"""

TRAFFIC_SECONDARY_SORT_SQL = f"SELECT * FROM ({PARSED_TRAFFIC_SQL}) ORDER BY up DESC, down DESC, phone"

TRAFFIC_LINE_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM traffic_log) AS lines,
       (SELECT count(*) FROM traffic_log WHERE line <> '') AS non_empty_lines,
       (SELECT CAST(coalesce(sum(length(line)), 0) AS BIGINT) FROM traffic_log) AS chars,
       (SELECT count(*) FROM ({PARSED_TRAFFIC_SQL})) AS parsed_lines,
       (SELECT CAST(coalesce(sum(up), 0) AS BIGINT) FROM ({PARSED_TRAFFIC_SQL})) AS up_total"""

INGESTED_TRAFFIC_SQL = """
WITH l AS (SELECT file, unnest(string_split(line, chr(10))) AS line FROM traffic_log),
f AS (SELECT file, list_filter(string_split(regexp_replace(line, '\\r$', ''), '\t'), lambda x: x <> '') AS f FROM l),
g AS (
  SELECT file, f, list_transform([f[1], f[len(f) - 4], f[len(f) - 3], f[len(f) - 2], f[len(f) - 1], f[len(f)]],
    lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END) AS n
  FROM f WHERE len(f) >= 9
)
SELECT file, make_timestamp(n[1] * 1000) AS event_ts, CAST(make_timestamp(n[1] * 1000) AS DATE) AS date,
       f[2] AS phone, f[3] AS station, f[4] AS ip, n[2] AS up_packets, n[3] AS down_packets, n[4] AS up_bytes,
       n[5] AS down_bytes, CAST(n[6] AS INTEGER) AS http_status
FROM g WHERE NOT list_contains(list_transform(n, lambda x: x IS NULL), true)
  AND n[1] BETWEEN -62135596800000 AND 253402300799999 AND TRY_CAST(n[6] AS INTEGER) IS NOT NULL"""

DAILY_TRAFFIC_SQL = """
WITH l AS (SELECT unnest(string_split(line, chr(10))) AS line FROM traffic_log),
f AS (SELECT list_filter(string_split(regexp_replace(line, '\\r$', ''), '\t'), lambda x: x <> '') AS f FROM l),
g AS (
  SELECT f[2] AS phone, list_transform([f[1], f[len(f) - 2], f[len(f) - 1]],
    lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN TRY_CAST(trim(x) AS BIGINT) END) AS n
  FROM f WHERE len(f) >= 9
)
SELECT CAST(make_timestamp(n[1] * 1000) AS DATE) AS date, phone, count(*) AS lines, sum(n[2])::BIGINT AS up,
       sum(n[3])::BIGINT AS down, sum(n[2] + n[3])::BIGINT AS total
FROM g WHERE n[1] BETWEEN -62135596800000 AND 253402300799999 AND n[2] IS NOT NULL AND n[3] IS NOT NULL
GROUP BY 1, 2"""
