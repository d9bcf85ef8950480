"""Text sources: lines with their file name, delimited and quoted records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: A double-quoted field with its backslash escapes.
QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines (``line``) with the name of their file (``file``).

    Only a line feed ends a line; a carriage return stays part of it. A large
    file may be kept as several parts in a folder ``file=<name>``.
    """
    lines = spark.read.option("lineSep", "\n")
    if "file" in lines.text(path).columns:
        return lines.schema("value string, file string").text(path).select(F.col("value").alias("line"), "file")
    return lines.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Typed rows of separated text; rows with too few fields are dropped.
    A separator inside double quotes is part of its field."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    df = (spark.read.schema(T.StructType([*st.fields, T.StructField("_bad", T.StringType())]))
          .option("sep", sep).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_bad")
          .csv(path))
    unquoted = F.regexp_replace("_bad", QUOTED, "")
    short = F.size(F.split(unquoted, _regex_literal(sep))) < len(st.fields)
    return df.where(F.col("_bad").isNull() | ~short).drop("_bad")


def _regex_literal(sep: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\/" else c for c in sep)


def scan_quoted(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",",
                quote: str = '"', escape: str = "\\") -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected lines) of quoted, separated text with
    backslash-escaped quotes. A line whose field count differs from
    ``names`` is rejected, unchanged, and never fails the job."""
    schema = ", ".join(f"`{name}` string" for name in [*names, "_rejected"])
    options = {"sep": sep, "quote": quote, "escape": escape, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_rejected"}
    # Lines are parsed one by one, so either result can be read without the other.
    lines = spark.read.text(path).where(F.col("value").rlike("[^\\x00-\\x20]"))
    rows = lines.select(F.from_csv("value", schema, options).alias("r")).select("r.*")
    good = rows.where(F.col("_rejected").isNull()).drop("_rejected")
    bad = rows.where(F.col("_rejected").isNotNull()).select(F.col("_rejected").alias("line"))
    return good, bad
