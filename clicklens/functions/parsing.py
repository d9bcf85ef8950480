"""Parsing of the raw text columns: action times, comma-joined id lists,
JSON fields and exact half-up ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action times are written as yyyy-MM-dd H:mm:ss; the hour may lack its zero.
ACTION_TIME_PATTERN = "yyyy-MM-dd H:mm:ss"
ACTION_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}\z"
# Milliseconds of the first and last instant a timestamp can show.
EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def action_ts(col: Column | str) -> Column:
    """Strictly parse an action time in UTC; anything else gives null."""
    return F.when(_c(col).rlike(ACTION_TIME_SHAPE), F.try_to_timestamp(_c(col), F.lit(ACTION_TIME_PATTERN)))


def whole_number(col: Column | str, dtype: str = "bigint") -> Column:
    """Trimmed text read as a whole number (optional sign, digits only);
    anything else, or an out-of-range value, gives null."""
    t = F.trim(_c(col))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(dtype))


# A list element that is a whole number, with spaces around it.
ID_ELEMENT = r"(?:^|,) *([+-]?[0-9]+) *(?=,|\z)"


def id_list(col: Column | str) -> Column:
    """Comma-joined ids as ``array<bigint>`` in written order.

    Elements are trimmed; empty and non-numeric elements are dropped and
    repeats are kept. A null list stays null. Built from a regular-expression
    extraction and an array cast, with no per-element lambda.
    """
    numbers = F.regexp_extract_all(_c(col), F.lit(ID_ELEMENT), 1).try_cast("array<bigint>")
    return F.array_compact(numbers)


def id_list_elements(col: Column | str) -> Column:
    """Non-empty trimmed elements of a comma-joined list as
    ``array<struct<position:int, id:bigint>>``; a non-numeric element keeps
    its place with a null id. A null list stays null."""
    kept = F.filter(F.transform(F.split(_c(col), ","), lambda e: F.trim(e)), lambda e: e != "")
    return F.transform(kept, lambda e, i: F.struct((i + 1).alias("position"),
                                                  whole_number(e).alias("id")))


def json_field(col: Column | str, field: str) -> Column:
    """Text of a top-level JSON field: digits for a number, the content of a
    quoted string. Null for null or malformed JSON or a missing field."""
    # As the only element of an array, the text can't be followed by anything.
    whole = F.try_parse_json(F.concat(F.lit("["), _c(col), F.lit("]")))
    single = whole.isNotNull() & F.try_variant_get(whole, "$[1]", "string").isNull()
    return F.when(single, F.get_json_object(_c(col), f"$.{field}"))


def half_up_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, computed on
    integers so that 29/200 gives exactly 0.15; null when ``den`` is 0."""
    m = 10 ** scale
    q = F.floor((num.cast("long") * (2 * m) + den) / (den.cast("long") * 2))
    return F.when(den != 0, (q / F.lit(float(m))).cast("double"))


def chunks(arr: Column, size: int) -> Column:
    """An array cut into consecutive pieces of ``size`` elements (the last may
    be shorter); an empty array gives no pieces, null stays null."""
    n = F.ceil(F.size(arr) / F.lit(size)).cast("int")
    return F.when(arr.isNull(), F.lit(None)).otherwise(
        F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.slice(arr, i * size + 1, size)))


def same_members(a: Column, b: Column) -> Column:
    """Same size and same members (as sets); false when either is null."""
    return F.coalesce((F.size(a) == F.size(b)) & (F.size(F.array_except(a, b)) == 0)
                      & (F.size(F.array_except(b, a)) == 0), F.lit(False))


def day_key_from_epoch_ms(ms: Column) -> Column:
    """``yyyyMMdd`` (UTC) of an epoch-milliseconds value."""
    return F.date_format(F.timestamp_millis(ms), "yyyyMMdd")


def date_hour_key(ts: Column) -> Column:
    """``yyyy-MM-dd_HH`` reporting key of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd_HH")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when reversed)."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def on_day(ts: Column, as_of: Column, days_back: int = 0) -> Column:
    """True when ``ts`` falls on the date ``days_back`` days before ``as_of``'s
    date (0: the same day, 1: the day before)."""
    return F.to_date(ts) == F.date_sub(F.to_date(as_of), days_back)
