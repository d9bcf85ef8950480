"""Mobile traffic logs: parse tab-separated lines, total bytes per phone,
rankings, prefix buckets and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.cleansing import phone_bucket, phone_region
from clicklens.functions.parsing import EPOCH_MS_RANGE, whole_number

MIN_FIELDS = 9


def _fields(line: str = "line") -> F.Column:
    """Tab fields of a line without one trailing CR, empty fields dropped."""
    return F.array_remove(F.split(F.regexp_replace(F.col(line), "\r\\z", ""), "\t"), "")


def parse_traffic(log: DataFrame) -> DataFrame:
    """(phone, up, down) of each line with at least 9 non-empty fields whose
    up and down (3rd and 2nd from last) are whole numbers."""
    f = _fields()
    parsed = log.select(
        F.when(F.size(f) >= MIN_FIELDS, F.struct(
            F.element_at(f, 2).alias("phone"),
            whole_number(F.element_at(f, -3)).alias("up"),
            whole_number(F.element_at(f, -2)).alias("down"))).alias("r"))
    return parsed.where(F.col("r.up").isNotNull() & F.col("r.down").isNotNull()).select("r.*")


NUMBERS = {"up_packets": "bigint", "down_packets": "bigint", "up_bytes": "bigint", "down_bytes": "bigint", "http_status": "int"}
#: Columns of a typed traffic line.
TYPED = ("file string, event_ts timestamp, date date, phone string, station string, ip string, "
         + ", ".join(f"{name} {kind}" for name, kind in NUMBERS.items()))


def typed_traffic(log: DataFrame) -> DataFrame:
    """``file, line`` with ``record``: the line's typed columns, or null.

    A line is valid with at least 9 non-empty fields, of which the first is a
    time in milliseconds within the years 1 to 9999 and the last five are
    packets, bytes and a status that fit their columns.
    """
    f = F.col("f")
    last = [whole_number(F.try_element_at(f, F.lit(i - len(NUMBERS))), kind).alias(name)
            for i, (name, kind) in enumerate(NUMBERS.items())]
    split = log.select("file", "line", _fields().alias("f")).select(
        "file", "line", "f", whole_number(F.try_element_at(f, F.lit(1))).alias("ms"), F.struct(*last).alias("n"))
    valid = (F.size(f) >= MIN_FIELDS) & F.col("ms").between(*EPOCH_MS_RANGE)
    for name in NUMBERS:
        valid = valid & F.col(f"n.{name}").isNotNull()
    time = F.timestamp_millis("ms")
    texts = [F.element_at(f, i).alias(name) for i, name in enumerate(("phone", "station", "ip"), 2)]
    record = F.struct(time.alias("event_ts"), F.to_date(time).alias("date"), *texts, "n.*")
    return split.select("file", "line", F.when(valid, record).alias("record"))


def dated_traffic(log: DataFrame, line: str = "line") -> DataFrame:
    """``date, phone, up, down`` of the lines that ``parse_traffic`` takes and
    whose first field is a time in milliseconds within the years 1 to 9999."""
    field = lambda i: F.try_element_at("f", F.lit(i))
    typed = log.select(_fields(line).alias("f")).where(F.size("f") >= MIN_FIELDS).select(
        whole_number(field(1)).alias("ms"), field(2).alias("phone"),
        whole_number(field(-3)).alias("up"), whole_number(field(-2)).alias("down"))
    valid = F.col("ms").between(*EPOCH_MS_RANGE) & F.col("up").isNotNull() & F.col("down").isNotNull()
    return typed.where(valid).select(F.to_date(F.timestamp_millis("ms")).alias("date"), "phone", "up", "down")


def traffic_totals(parsed: DataFrame) -> DataFrame:
    """Sums per phone (partial sums combine map-side, so a hot phone costs
    one row per input partition in the shuffle)."""
    return (parsed.groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def with_prefix_bucket(totals: DataFrame) -> DataFrame:
    """Totals with the output bucket of the phone prefix."""
    return totals.withColumn("bucket", phone_bucket(F.col("phone")))


def region_traffic(parsed: DataFrame) -> DataFrame:
    """Lines, distinct phones and byte sums per region of the phone prefix."""
    return (parsed.withColumn("region", phone_region(F.col("phone"))).groupBy("region")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("phone").alias("phones"),
                 F.sum("up").alias("up"), F.sum("down").alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def secondary_sort(parsed: DataFrame) -> DataFrame:
    """Parsed lines by up bytes, then down bytes (both descending), then phone."""
    return parsed.orderBy(F.desc("up"), F.desc("down"), F.asc("phone"))


def line_totals(log: DataFrame) -> DataFrame:
    """Lines, non-empty lines, code points, and parsed lines with their up
    bytes, all in one pass."""
    f = _fields()
    up = F.when(F.size(f) >= MIN_FIELDS, whole_number(F.element_at(f, -3)))
    down = F.when(F.size(f) >= MIN_FIELDS, whole_number(F.element_at(f, -2)))
    ok = up.isNotNull() & down.isNotNull()
    return log.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line") != "").alias("non_empty_lines"),
                   F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("long").alias("chars"),
                   F.count_if(ok).alias("parsed_lines"),
                   F.coalesce(F.sum(F.when(ok, up)), F.lit(0)).cast("long").alias("up_total"))
