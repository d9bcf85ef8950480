"""Access-log queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import weblogs as ops
from clicklens.session import fresh_dir
from clicklens.sources.tables import read_table, spread

DEFAULT_TYPE_MAP = {"status": "int", "body_bytes_sent": "long"}


def _log(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "access_log"))


def clean_access_log(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Cleansed rows, written as a table; returns the written rows."""
    target = target or fresh_dir(spark, "access-log-clean")
    ops.clean_access_log(_log(spark, root)).write.mode("overwrite").parquet(target)
    spark.catalog.refreshByPath(target)
    return spark.read.parquet(target)


def normalize_addresses(spark: SparkSession, root: str) -> DataFrame:
    """IPv4 and MAC addresses as numbers and canonical text."""
    return ops.normalize_addresses(_log(spark, root))


def fingerprint_requests(spark: SparkSession, root: str) -> DataFrame:
    """MD5 (upper-case and short) and SHA-1 digests of each distinct request."""
    return ops.fingerprint_requests(_log(spark, root))


def type_audit_access_log(spark: SparkSession, root: str,
                          type_map: Mapping[str, str] = DEFAULT_TYPE_MAP,
                          columns: list[str] | None = None) -> DataFrame:
    """Columns typed by a case-insensitive name-to-type map; values that do not fit become null."""
    return ops.type_audit(_log(spark, root), type_map,
                          columns or ["remote_addr", "status", "body_bytes_sent"])


def large_responses(spark: SparkSession, root: str, min_bytes: int = 100000) -> DataFrame:
    """Rows whose response size, read as a number, exceeds ``min_bytes``."""
    return ops.large_responses(_log(spark, root), min_bytes)


def access_log_visits(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Requests grouped into visits that a pause of over ``minutes`` ends."""
    return ops.visits(ops.clean_access_log(_log(spark, root)), minutes)


def access_log_report_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the cleansed log and its hourly report below ``target`` (a new
    folder by default); returns the report."""
    target = target or fresh_dir(spark, "access-log-report")
    clean = clean_access_log(spark, root, f"{target}/requests")
    ops.hourly_report(clean).write.mode("overwrite").parquet(f"{target}/hours")
    spark.catalog.refreshByPath(f"{target}/hours")
    return spark.read.parquet(f"{target}/hours")


# Check SQL (DuckDB): the tests compare the queries above with it.

_T = "trim(replace(time_local, '\"', ''))"
_RE = r"^(\d{2})/([A-Z][a-z]{2})/(\d{4}):(\d{2}):(\d{2}):(\d{2})"
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_DIGITS = (f"regexp_extract({_T}, '{_RE}', 3) || lpad(CAST(list_position({_MONTHS}, regexp_extract({_T}, '{_RE}', 2)) AS VARCHAR), 2, '0') || "
           f"regexp_extract({_T}, '{_RE}', 1) || regexp_extract({_T}, '{_RE}', 4) || "
           f"regexp_extract({_T}, '{_RE}', 5) || regexp_extract({_T}, '{_RE}', 6)")

CLEAN_ACCESS_LOG_SQL = f"""
SELECT coalesce(replace(remote_addr, '"', ''), '') AS remote_addr,
       coalesce(replace(client_mac, '"', ''), '') AS client_mac,
       CASE WHEN time_local IS NULL THEN NULL
            WHEN regexp_matches({_T}, '{_RE}') AND try_strptime({_DIGITS}, '%Y%m%d%H%M%S') IS NOT NULL THEN {_DIGITS}
            ELSE '' END AS time_local,
       coalesce(replace(request, '"', ''), '') AS request,
       coalesce(replace(status, '"', ''), '') AS status,
       coalesce(replace(body_bytes_sent, '"', ''), '') AS body_bytes_sent,
       coalesce(replace(http_referer, '"', ''), '') AS http_referer,
       coalesce(replace(http_user_agent, '"', ''), '') AS http_user_agent
FROM access_log"""

_IP = "trim(replace(remote_addr, '\"', ''))"
_IPRE = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
_OCT = [f"TRY_CAST(regexp_extract({_IP}, '{_IPRE}', {i}) AS BIGINT)" for i in range(1, 5)]
_MAC = "replace(client_mac, '\"', '')"
_MACRE = r"^[0-9A-Fa-f]{2}([:-])[0-9A-Fa-f]{2}(\1[0-9A-Fa-f]{2}){4}$"
_MACOK = (f"(regexp_full_match({_MAC}, '[0-9A-Fa-f]{{2}}(:[0-9A-Fa-f]{{2}}){{5}}') OR "
          f"regexp_full_match({_MAC}, '[0-9A-Fa-f]{{2}}(-[0-9A-Fa-f]{{2}}){{5}}'))")

NORMALIZE_ADDRESSES_SQL = f"""
SELECT replace(remote_addr, '"', '') AS ip,
       CASE WHEN {_IP} = '' THEN 0
            WHEN regexp_full_match({_IP}, '{_IPRE}') AND {" AND ".join(f"{o} <= 255" for o in _OCT)}
            THEN {_OCT[0]} * 16777216 + {_OCT[1]} * 65536 + {_OCT[2]} * 256 + {_OCT[3]} END AS ip_long,
       CASE WHEN {_MAC} = '' THEN '' WHEN {_MACOK} THEN lower(replace({_MAC}, '-', ':')) END AS mac_text,
       CASE WHEN {_MAC} = '' THEN 0 WHEN {_MACOK}
            THEN CAST(('0x' || replace(replace({_MAC}, '-', ''), ':', '')) AS BIGINT) END AS mac_long
FROM access_log"""

FINGERPRINT_REQUESTS_SQL = """
SELECT request, upper(md5(request)) AS md5_upper,
       CASE WHEN ltrim(md5(request), '0') = '' THEN '0' ELSE ltrim(md5(request), '0') END AS md5_short,
       sha1(request) AS sha1
FROM (SELECT DISTINCT replace(request, '"', '') AS request FROM access_log WHERE request IS NOT NULL)"""

TYPE_AUDIT_ACCESS_LOG_SQL = """
SELECT replace(remote_addr, '"', '') AS remote_addr,
       CASE WHEN regexp_full_match(trim(replace(status, '"', '')), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(replace(status, '"', '')) AS INTEGER) END AS status,
       CASE WHEN regexp_full_match(trim(replace(body_bytes_sent, '"', '')), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(replace(body_bytes_sent, '"', '')) AS BIGINT) END AS body_bytes_sent
FROM access_log"""

LARGE_RESPONSES_SQL = """
SELECT * FROM (
  SELECT replace(remote_addr, '"', '') AS remote_addr, replace(request, '"', '') AS request,
         CASE WHEN regexp_full_match(trim(replace(body_bytes_sent, '"', '')), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(replace(body_bytes_sent, '"', '')) AS BIGINT) END AS bytes
  FROM access_log) WHERE bytes > 100000"""

ACCESS_LOG_VISITS_SQL = f"""
WITH r AS (SELECT remote_addr, strptime(time_local, '%Y%m%d%H%M%S') AS t FROM ({CLEAN_ACCESS_LOG_SQL})
           WHERE remote_addr <> '' AND time_local <> ''),
b AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true)::INT AS begins FROM r WINDOW w AS (PARTITION BY remote_addr ORDER BY t)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY remote_addr ORDER BY t)::INT AS visit FROM b)
SELECT remote_addr, visit, strftime(min(t), '%Y%m%d%H%M%S') AS start_time, strftime(max(t), '%Y%m%d%H%M%S') AS end_time,
       date_diff('second', min(t), max(t)) AS seconds, count(*) AS requests
FROM v GROUP BY remote_addr, visit"""

ACCESS_LOG_REPORT_JOB_SQL = f"""
SELECT CASE WHEN time_local <> '' THEN left(time_local, 10) END AS hour, count(*) AS requests,
       count(DISTINCT nullif(remote_addr, '')) AS visitors,
       count(*) FILTER (WHERE regexp_full_match(trim(status), '[+-]?[0-9]+') AND TRY_CAST(trim(status) AS DOUBLE) >= 400) AS errors,
       coalesce(sum(CASE WHEN regexp_full_match(trim(body_bytes_sent), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(body_bytes_sent) AS BIGINT) END), 0)::BIGINT AS bytes
FROM ({CLEAN_ACCESS_LOG_SQL}) GROUP BY 1"""
