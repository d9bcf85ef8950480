"""Scalar helpers registered as SQL functions, so SQL text can call them by
name. Each is a SQL-bodied temporary function: it expands to built-in
expressions inside the query plan, with no Python evaluation."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clicklens.functions.cleansing import ACCESS_TIME_RE, MONTHS, OTHER_REGION, PHONE_REGIONS

_MONTH_ARRAY = ", ".join(f"'{m}'" for m in MONTHS)


def _part(i: int) -> str:
    pattern = ACCESS_TIME_RE.replace("\\", "\\\\")
    return f"regexp_extract(trim(translate(s, '\"', '')), '{pattern}', {i})"


_REGION_MAP = ", ".join(f"'{k}', '{v}'" for k, v in PHONE_REGIONS.items())

HELPERS = {
    # id, separator, name; a null part prints as null
    "concat_long_string": """(id BIGINT, name STRING, sep STRING) RETURNS STRING
        RETURN concat(coalesce(CAST(id AS STRING), 'null'), sep, coalesce(name, 'null'))""",
    # text of a top-level JSON field; null for malformed JSON or more than one value
    "json_field": """(json STRING, field STRING) RETURNS STRING
        RETURN CASE WHEN try_parse_json(concat('[', json, ']')) IS NOT NULL
                    AND try_variant_get(try_parse_json(concat('[', json, ']')), '$[1]', 'string') IS NULL
               THEN get_json_object(json, concat('$.', field)) END""",
    # all double quotes removed, null as empty text
    "remove_quotes": """(s STRING) RETURNS STRING RETURN coalesce(translate(s, '"', ''), '')""",
    # dd/MMM/yyyy:HH:mm:ss[ zone] as yyyyMMddHHmmss; unreadable gives ''
    "format_access_time": f"""(s STRING) RETURNS STRING RETURN
        CASE WHEN s IS NULL THEN NULL ELSE coalesce(date_format(try_to_timestamp(concat(
            {_part(3)}, lpad(CAST(array_position(array({_MONTH_ARRAY}), {_part(2)}) AS STRING), 2, '0'),
            {_part(1)}, {_part(4)}, {_part(5)}, {_part(6)}), 'yyyyMMddHHmmss'), 'yyyyMMddHHmmss'), '') END""",
    # region of a phone by its three-digit prefix
    "phone_to_area": f"""(phone STRING) RETURNS STRING
        RETURN coalesce(map({_REGION_MAP})[substr(phone, 1, 3)], '{OTHER_REGION}')""",
    # real lower case
    "lower_text": """(s STRING) RETURNS STRING RETURN lower(s)""",
}


def register_sql_helpers(spark: SparkSession) -> list[str]:
    """Register every helper as a temporary SQL function; returns their names."""
    for name, body in HELPERS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(HELPERS)
