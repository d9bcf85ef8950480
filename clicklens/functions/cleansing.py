"""Cleansing of web access-log and user text fields with built-in
expressions: quote stripping, access-time rewriting, address conversion,
fingerprints, typed audits and string normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations accepted in access times, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
ACCESS_TIME_RE = r"^(\d{2})/([A-Z][a-z]{2})/(\d{4}):(\d{2}):(\d{2}):(\d{2})"
IPV4_RE = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"
MAC_RE = r"^[0-9A-Fa-f]{2}([:-])[0-9A-Fa-f]{2}(\1[0-9A-Fa-f]{2}){4}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_quotes(col) -> Column:
    """All double quotes removed; null becomes the empty string."""
    return F.coalesce(F.translate(_c(col), '"', ""), F.lit(""))


def unquote(col) -> Column:
    """Double quotes removed; null stays null."""
    return F.translate(_c(col), '"', "")


def access_time_compact(col) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss[ anything]`` rewritten as ``yyyyMMddHHmmss``;
    the suffix (a zone) is ignored without conversion. Null stays null; a
    value that does not read gives the empty string."""
    t = F.trim(unquote(col))
    head = F.regexp_extract(t, ACCESS_TIME_RE, 0)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(t, ACCESS_TIME_RE, 2))
    text = F.concat(F.regexp_extract(t, ACCESS_TIME_RE, 3), F.lpad(month_no.cast("string"), 2, "0"),
                    F.regexp_extract(t, ACCESS_TIME_RE, 1), F.regexp_extract(t, ACCESS_TIME_RE, 4),
                    F.regexp_extract(t, ACCESS_TIME_RE, 5), F.regexp_extract(t, ACCESS_TIME_RE, 6))
    valid = F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss")).isNotNull() & (month_no > 0) & (head != "")
    return F.when(_c(col).isNull(), F.lit(None).cast("string")).when(valid, text).otherwise(F.lit(""))


def ipv4_to_long(col) -> Column:
    """a.b.c.d (each 0-255) as a·2^24 + b·2^16 + c·2^8 + d; 0 for an empty or
    blank address, null for anything else, such as a padded address."""
    t = unquote(col)
    octets = [F.regexp_extract(t, IPV4_RE, i).try_cast("long") for i in range(1, 5)]
    ok = t.rlike(IPV4_RE)
    for o in octets:
        ok = ok & (o <= 255)
    value = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(F.trim(t) == "", F.lit(0).cast("long")).when(ok, value)


def long_to_ipv4(col) -> Column:
    v = _c(col)
    return F.concat_ws(".", *[F.shiftrightunsigned(v, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])


def mac_text(col) -> Column:
    """Six hex groups joined by ``:`` or ``-`` in lower case with ``:``; the
    empty string for an empty MAC, null for any other form."""
    t = unquote(col)
    return F.when(t == "", F.lit("")).when(t.rlike(MAC_RE), F.lower(F.regexp_replace(t, "-", ":")))


def mac_to_long(col) -> Column:
    """The 48-bit value of a MAC; 0 when empty, null when malformed."""
    t = unquote(col)
    return F.when(t == "", F.lit(0).cast("long")).when(
        t.rlike(MAC_RE), F.conv(F.regexp_replace(t, "[:-]", ""), 16, 10).cast("long"))


def long_to_mac(col) -> Column:
    hexed = F.lpad(F.lower(F.conv(_c(col).cast("string"), 10, 16)), 12, "0")
    return F.concat_ws(":", *[F.substring(hexed, i, 2) for i in range(1, 13, 2)])


def md5_upper(col) -> Column:
    return F.upper(F.md5(_c(col)))


def md5_short(col) -> Column:
    """Lower-case MD5 hex without leading zeros (``0`` for a zero digest)."""
    stripped = F.regexp_replace(F.md5(_c(col)), "^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def sha1_hex(col) -> Column:
    return F.sha1(_c(col))


# Type names accepted by a type map, with the Spark type each one casts to.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TYPE_NAMES = {"int": "int", "long": "bigint", "float": "double"}


def typed(col, type_name: str) -> Column:
    """Quotes removed, trimmed and cast; empty, non-numeric or out-of-range
    values give null, never an error."""
    t = F.trim(unquote(col))
    spark_type = TYPE_NAMES[type_name.lower()]
    if spark_type == "double":
        number = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
        return F.when(F.abs(number) < float("inf"), number)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast(spark_type))


def lower_text(col) -> Column:
    return F.lower(_c(col))


def strip_edge_commas(col) -> Column:
    """At most one leading and one trailing comma removed."""
    return F.regexp_replace(F.regexp_replace(_c(col), "^,", ""), ",\\z", "")


def pad2(col) -> Column:
    """Decimal text left-padded with 0 to two characters; longer unchanged."""
    t = _c(col).cast("string")
    return F.when(F.length(t) < 2, F.lpad(t, 2, "0")).otherwise(t)


def is_missing(col) -> Column:
    return _c(col).isNull() | (_c(col) == "")


# Region of a phone number by its first three digits.
PHONE_REGIONS = {"136": "beijing", "137": "tianji", "138": "nanjing", "139": "shanghai", "188": "toyoko"}
OTHER_REGION = "huoxing"
# Output bucket of a phone number by its first three digits.
PHONE_BUCKETS = {"136": 0, "137": 1, "138": 2, "139": 3}
OTHER_BUCKET = 4


def lookup(col, mapping: dict, default) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, _c(col)), F.lit(default))


def phone_region(phone) -> Column:
    return lookup(F.substring(_c(phone), 1, 3), PHONE_REGIONS, OTHER_REGION)


def phone_bucket(phone) -> Column:
    return lookup(F.substring(_c(phone), 1, 3), PHONE_BUCKETS, OTHER_BUCKET).cast("int")
