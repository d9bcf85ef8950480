"""Analysis tasks: typed parameters from the task table's JSON.

``task_param`` is a JSON object whose values are arrays of strings, of which
only the first element counts; a list is one comma-joined string. A missing
key, an empty array, empty text or unreadable JSON leaves a parameter unset.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.parsing import whole_number
from clicklens.sources.tables import read_table

PARAM_JSON_TYPE = "map<string,array<string>>"


def _first(params: Column, key: str) -> Column:
    v = F.try_element_at(F.try_element_at(params, F.lit(key)), F.lit(1))
    return F.when(v != "", v)


def _split_numbers(text: Column) -> Column:
    return F.split(text, ",").try_cast("array<bigint>")


def expand_task_params(tasks: DataFrame) -> DataFrame:
    """One typed row per task (task_id, task_type and the ten parameters)."""
    p = F.from_json(F.col("task_param"), PARAM_JSON_TYPE)
    return tasks.select(
        "task_id", "task_type",
        F.try_to_date(_first(p, "startDate"), "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(_first(p, "endDate"), "yyyy-MM-dd").alias("end_date"),
        whole_number(_first(p, "startAge"), "int").alias("start_age"),
        whole_number(_first(p, "endAge"), "int").alias("end_age"),
        _first(p, "sex").alias("sex"),
        F.split(_first(p, "professionals"), ",").alias("professionals"),
        F.split(_first(p, "cities"), ",").alias("cities"),
        F.split(_first(p, "keywords"), ",").alias("keywords"),
        _split_numbers(_first(p, "categoryIds")).alias("category_ids"),
        _split_numbers(_first(p, "targe_page_flow")).alias("page_flow"),
    )


@dataclass(frozen=True)
class TaskParams:
    """Parameters of one task, passed to operators as literals so that the
    date range reaches the parquet scan as a pushed filter."""

    task_id: int | None = None
    task_type: str | None = None
    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    sex: str | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    page_flow: tuple[int | None, ...] | None = None


def _iso(d: dt.date | None) -> str | None:
    return d.isoformat() if d is not None else None


def _tuple(v):
    return tuple(v) if v is not None else None


def load_task(spark: SparkSession, root: str, task_id: int) -> TaskParams:
    """Read one task's parameters. The task table is keyed by task_id, so at
    most one row reaches the driver. A missing task raises ``KeyError``."""
    rows = (expand_task_params(read_table(spark, root, "task").where(F.col("task_id") == task_id))
            .limit(2).collect())
    if not rows:
        raise KeyError(f"no task with task_id={task_id}")
    r = rows[0]
    return TaskParams(
        task_id=r.task_id, task_type=r.task_type,
        start_date=_iso(r.start_date), end_date=_iso(r.end_date),
        start_age=r.start_age, end_age=r.end_age, sex=r.sex,
        professionals=_tuple(r.professionals), cities=_tuple(r.cities),
        keywords=_tuple(r.keywords),
        category_ids=_tuple(x for x in r.category_ids if x is not None) if r.category_ids is not None else None,
        page_flow=_tuple(r.page_flow),
    )


def task_params(spark: SparkSession, root: str) -> DataFrame:
    """Every task's parameters as typed columns."""
    return expand_task_params(read_table(spark, root, "task"))


TASK_PARAMS_SQL = """
WITH t AS (
  SELECT task_id, task_type,
         CASE WHEN task_param IS NOT NULL AND json_valid(task_param) THEN task_param END AS j
  FROM task
), f AS (
  SELECT task_id, task_type,
         nullif(json_extract_string(j, '$.startDate[0]'), '') AS start_date,
         nullif(json_extract_string(j, '$.endDate[0]'), '') AS end_date,
         nullif(json_extract_string(j, '$.startAge[0]'), '') AS start_age,
         nullif(json_extract_string(j, '$.endAge[0]'), '') AS end_age,
         nullif(json_extract_string(j, '$.sex[0]'), '') AS sex,
         nullif(json_extract_string(j, '$.professionals[0]'), '') AS professionals,
         nullif(json_extract_string(j, '$.cities[0]'), '') AS cities,
         nullif(json_extract_string(j, '$.keywords[0]'), '') AS keywords,
         nullif(json_extract_string(j, '$.categoryIds[0]'), '') AS category_ids,
         nullif(json_extract_string(j, '$.targe_page_flow[0]'), '') AS page_flow
  FROM t
)
SELECT task_id, task_type,
       TRY_CAST(start_date AS DATE) AS start_date,
       TRY_CAST(end_date AS DATE) AS end_date,
       TRY_CAST(start_age AS INTEGER) AS start_age,
       TRY_CAST(end_age AS INTEGER) AS end_age,
       sex,
       string_split(professionals, ',') AS professionals,
       string_split(cities, ',') AS cities,
       string_split(keywords, ',') AS keywords,
       list_transform(string_split(category_ids, ','), lambda x: TRY_CAST(x AS BIGINT)) AS category_ids,
       list_transform(string_split(page_flow, ','), lambda x: TRY_CAST(x AS BIGINT)) AS page_flow
FROM f
"""
