"""Web access-log cleansing: quotes, access times, addresses, fingerprints,
typed audits and large responses; visits and hourly figures of cleansed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import cleansing as C
from clicklens.functions.parsing import whole_number

ACCESS_COLUMNS = ["remote_addr", "client_mac", "time_local", "request", "status",
                  "body_bytes_sent", "http_referer", "http_user_agent"]


def clean_access_log(log: DataFrame, time_col: str = "time_local") -> DataFrame:
    """Quotes removed from every field (null -> empty, except the time),
    the time rewritten as yyyyMMddHHmmss."""
    return log.select(*[(C.access_time_compact(c) if c == time_col else C.strip_quotes(c)).alias(c)
                        for c in log.columns])


def normalize_addresses(log: DataFrame, ip: str = "remote_addr", mac: str = "client_mac") -> DataFrame:
    """IPv4 and MAC addresses as numbers and canonical text."""
    return log.select(C.unquote(ip).alias("ip"), C.ipv4_to_long(ip).alias("ip_long"),
                      C.mac_text(mac).alias("mac_text"), C.mac_to_long(mac).alias("mac_long"))


def fingerprint_requests(log: DataFrame, col: str = "request") -> DataFrame:
    """Digests of each distinct request (quotes removed, nulls skipped)."""
    req = log.select(C.unquote(col).alias("request")).where(F.col("request").isNotNull()).distinct()
    return req.select("request", C.md5_upper("request").alias("md5_upper"),
                      C.md5_short("request").alias("md5_short"), C.sha1_hex("request").alias("sha1"))


def type_audit(log: DataFrame, type_map: Mapping[str, str], columns: list[str] | None = None) -> DataFrame:
    """Columns typed by a case-insensitive name -> type map (int, long,
    float); unmapped columns come back as text with quotes removed."""
    lowered = {k.lower(): v for k, v in type_map.items()}
    cols = columns or log.columns
    return log.select(*[(C.typed(c, lowered[c.lower()]) if c.lower() in lowered else C.unquote(c)).alias(c)
                        for c in cols])


def large_responses(log: DataFrame, min_bytes: int = 100000) -> DataFrame:
    """Rows whose response size, read as a whole number, exceeds ``min_bytes``."""
    b = C.typed("body_bytes_sent", "long")
    return (log.select(C.unquote("remote_addr").alias("remote_addr"), C.unquote("request").alias("request"),
                       b.alias("bytes"))
            .where(F.col("bytes") > min_bytes))


def visits(clean: DataFrame, minutes: int = 30) -> DataFrame:
    """Runs of requests from one address without a pause of more than
    ``minutes``, numbered per address in time order. Takes cleansed rows; those
    without an address or a time are left out.

    Requests are first counted per address and second. Runs are then found
    within each hour, and only their ends are compared across hours, so a busy
    address never fills a task with its requests.
    """
    def numbered(rows: DataFrame, group: list[str], start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(start)
        begins = F.coalesce((F.col(start) - F.lag(end).over(order) > minutes * 60).cast("int"), F.lit(1))
        return rows.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(order).cast("int"))

    second = F.unix_timestamp("time_local", "yyyyMMddHHmmss")
    seconds = (clean.where("remote_addr <> '' and time_local <> ''")
               .groupBy("remote_addr", second.alias("second")).agg(F.count("*").alias("requests"))
               .withColumn("hour", F.floor(F.col("second") / 3600)))
    hour = ["remote_addr", "hour"]
    spans = [F.sum("requests").alias("requests")]
    runs = numbered(seconds, hour, "second", "second").groupBy(*hour, "visit").agg(
        F.min("second").alias("start"), F.max("second").alias("end"), *spans).drop("visit")
    whole = numbered(runs, ["remote_addr"], "start", "end").groupBy("remote_addr", "visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *spans)
    shown = lambda c: F.date_format(F.timestamp_seconds(c), "yyyyMMddHHmmss")
    return whole.select("remote_addr", "visit", shown("start").alias("start_time"), shown("end").alias("end_time"),
                        (F.col("end") - F.col("start")).alias("seconds"), "requests")


def hourly_report(clean: DataFrame) -> DataFrame:
    """Requests, distinct addresses, errors (status 400 and above) and bytes
    per hour of cleansed rows. Rows without a readable time share a null hour."""
    hour = F.when(F.col("time_local") != "", F.substring("time_local", 1, 10))
    return clean.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("requests"),
        F.count_distinct(F.when(F.col("remote_addr") != "", F.col("remote_addr"))).alias("visitors"),
        F.count_if(whole_number("status", "double") >= 400).alias("errors"),
        F.coalesce(F.sum(whole_number("body_bytes_sent")), F.lit(0)).alias("bytes"))
