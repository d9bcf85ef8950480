"""One-line XML forum dumps: typed rows, markup word counts, year buckets
and code-point sanitising."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.parsing import whole_number
from clicklens.functions.text import ascii_letter_words, sanitize, with_decoded_entities

ROW_ATTRIBUTES = ["Id", "PostId", "Score", "Text", "CreationDate", "UserId", "Reputation",
                  "DisplayName", "LastAccessDate", "AboutMe"]
FORUM_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
# A data line: one self-closing <row .../> element, optionally padded by spaces.
# No attribute value can hold "<", so a second element never matches.
ROW_LINE = r"^\s*<row[\s/][^<]*/>\s*\z"
# Non-characters XML 1.0 forbids in documents.
NON_XML_CHARS = "[\\x{FFFE}\\x{FFFF}]"
_XML_OPTIONS = {"mode": "PERMISSIVE", "attributePrefix": "", "rowTag": "row", "ignoreSurroundingSpaces": "false",
                "columnNameOfCorruptRecord": "_corrupt"}


def parse_row_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file",)) -> DataFrame:
    """Lines with their attributes parsed by XML rules (``_attrs``) and an
    ``_is_row`` flag: a well-formed one-line ``<row/>`` element."""
    schema = ", ".join(f"{a} string" for a in ROW_ATTRIBUTES) + ", _corrupt string"
    parsed = F.from_xml(F.col(line), schema, _XML_OPTIONS)
    shaped = F.col(line).rlike(ROW_LINE) & ~F.col(line).rlike(NON_XML_CHARS)
    return (lines.select(*keep, F.col(line).alias("line"), F.when(shaped, parsed).alias("_attrs"))
            .withColumn("_is_row", F.coalesce(F.col("_attrs").isNotNull() & F.col("_attrs._corrupt").isNull(),
                                              F.lit(False))))


def _ts(col) -> F.Column:
    return F.try_to_timestamp(col, F.lit(FORUM_TIME_PATTERN))


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Typed columns of the well-formed ``<row/>`` lines."""
    a = "_attrs."
    return parsed.where("_is_row").select(
        "file",
        whole_number(F.col(a + "Id")).alias("id"), whole_number(F.col(a + "PostId")).alias("post_id"),
        whole_number(F.col(a + "Score"), "int").alias("score"), F.col(a + "Text").alias("text"),
        _ts(F.col(a + "CreationDate")).alias("creation_date"),
        whole_number(F.col(a + "UserId")).alias("user_id"),
        whole_number(F.col(a + "Reputation"), "int").alias("reputation"),
        F.col(a + "DisplayName").alias("display_name"),
        _ts(F.col(a + "LastAccessDate")).alias("last_access_date"),
        F.col(a + "AboutMe").alias("about_me"))


def scan_forum_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed data rows, skipped lines). Malformed lines never fail the job."""
    parsed = parse_row_lines(lines)
    return typed_rows(parsed), parsed.where(~F.col("_is_row")).select("file", "line")


TEXT_ATTRIBUTE = r'(?:^|\s)Text="([^"]*)"'


def markup_word_count(lines: DataFrame) -> DataFrame:
    """Words of the raw Text attributes: lower-cased, HTML entities decoded
    once, apostrophes deleted, everything but a-z treated as a space."""
    texts = (lines.where(F.col("line").rlike(TEXT_ATTRIBUTE))
             .select(F.lower(F.regexp_extract("line", TEXT_ATTRIBUTE, 1)).alias("t")))
    decoded = with_decoded_entities(texts, "t")
    return (decoded.select(F.explode(ascii_letter_words(F.col("t"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def users_by_access_year(lines: DataFrame, min_year: int = 2013) -> DataFrame:
    """User rows with a readable last-access time and their bucket ``year - min_year``, with the raw line."""
    users = parse_row_lines(lines.where(F.col("file").startswith("users-")))
    rows = users.where("_is_row").select(
        whole_number(F.col("_attrs.Id")).alias("id"),
        _ts(F.col("_attrs.LastAccessDate")).alias("last_access_date"), "line")
    return (rows.where(F.col("last_access_date").isNotNull())
            .select("id", "last_access_date",
                    (F.year("last_access_date") - F.lit(min_year)).cast("int").alias("bucket"), "line"))


def sanitize_lines(lines: DataFrame) -> DataFrame:
    """Lines without forbidden code points, with the number removed."""
    clean = sanitize(F.col("line"))
    return lines.select("file", clean.alias("line"),
                        (F.length("line") - F.length(clean)).cast("int").alias("removed"))
