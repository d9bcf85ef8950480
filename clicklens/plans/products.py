"""Product and city queries and the task-driven top-products-per-area job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import products as ops
from clicklens.plans.tasks import load_task
from clicklens.sources.sinks import read_task_result, write_task_result
from clicklens.sources.tables import read_table, spread

AREA_TOP_TABLE = "area_top3_product"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def enrich_product_clicks(spark: SparkSession, root: str, start_date: str | None = None,
                          end_date: str | None = None) -> DataFrame:
    """Valid product clicks in the date range with city, area, product name and status."""
    clicks = ops.product_clicks(spread(_t(spark, root, "user_visit_action")), start_date, end_date)
    return ops.enrich_product_clicks(clicks, _t(spark, root, "city_info"), _t(spark, root, "product_info"))


def area_product_clicks(spark: SparkSession, root: str, start_date: str | None = None,
                        end_date: str | None = None) -> DataFrame:
    """Clicks per area and product with the distinct ``id:name`` cities they came from."""
    clicks = ops.product_clicks(spread(_t(spark, root, "user_visit_action")), start_date, end_date)
    return ops.area_product_clicks(ops.clicks_with_cities(clicks, _t(spark, root, "city_info")))


def area_top3_product_job(spark: SparkSession, root: str, task_id: int = 2, n: int = 3,
                          cities: DataFrame | None = None) -> DataFrame:
    """Top products per area in the task's date range, stored under the task.

    The city dimension is its own source: pass ``cities`` (for example from
    ``clicklens.sources.jdbc.scan_jdbc``) or it is read from the table folder.
    """
    p = load_task(spark, root, task_id)
    clicks = ops.product_clicks(spread(_t(spark, root, "user_visit_action")), p.start_date, p.end_date)
    city_dim = cities if cities is not None else _t(spark, root, "city_info")
    enriched = ops.enrich_product_clicks(clicks, city_dim, _t(spark, root, "product_info"))
    write_task_result(ops.area_top_products(enriched, n), AREA_TOP_TABLE, task_id)
    return read_task_result(spark, AREA_TOP_TABLE, task_id).select(
        F.col("task_id").cast("int"), "area", "area_level", "product_id", "city_infos",
        "click_count", "product_name", "product_status")


def city_labels(spark: SparkSession, root: str, sep: str = ":") -> DataFrame:
    """``id<sep>name`` and ``id<sep>area`` labels of every city."""
    return ops.city_labels(_t(spark, root, "city_info"), sep)


def area_city_lists(spark: SparkSession, root: str) -> DataFrame:
    """The distinct city names of each area, comma-joined."""
    return ops.area_city_lists(_t(spark, root, "city_info"))


def product_status_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level ``product_status`` and ``weight_g`` of each product's JSON as text."""
    return ops.product_status_fields(_t(spark, root, "product_info"))


def click_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Every click with its product name; clicks on unknown products keep an empty name."""
    return ops.click_product_names(_t(spark, root, "user_visit_action"), _t(spark, root, "product_info"))


# Check SQL (DuckDB): the tests compare the queries above with it.

_CITY_ID = ("CASE WHEN regexp_full_match(trim(u.city_id), '[+-]?[0-9]+') "
            "THEN TRY_CAST(trim(u.city_id) AS BIGINT) END")
_STATUS = ("json_extract_string(CASE WHEN json_valid(pr.extend_info) THEN pr.extend_info END, "
           "'$.product_status')")

ENRICH_PRODUCT_CLICKS_SQL = f"""
SELECT u.action_time, c.city_id, c.city_name, c.area, u.click_product_id AS product_id, pr.product_name,
       {_STATUS} AS product_status
FROM user_visit_action u
JOIN city_info c ON c.city_id = {_CITY_ID}
JOIN product_info pr ON pr.product_id = u.click_product_id
WHERE u.click_product_id IS NOT NULL"""

AREA_PRODUCT_CLICKS_SQL = f"""
SELECT c.area, u.click_product_id AS product_id, count(*) AS click_count,
       array_to_string(list_sort(list_distinct(list(CAST(c.city_id AS VARCHAR) || ':' || c.city_name))), ',') AS city_infos
FROM user_visit_action u JOIN city_info c ON c.city_id = {_CITY_ID}
WHERE u.click_product_id IS NOT NULL
GROUP BY c.area, u.click_product_id"""

AREA_TOP3_PRODUCT_JOB_SQL = f"""
WITH p AS (
  SELECT nullif(json_extract_string(j, '$.startDate[0]'), '') AS sd,
         nullif(json_extract_string(j, '$.endDate[0]'), '') AS ed
  FROM (SELECT CASE WHEN json_valid(task_param) THEN task_param END AS j FROM task WHERE task_id = 2)
),
e AS (
  SELECT c.city_id, c.city_name, c.area, u.click_product_id AS product_id, pr.product_name,
         {_STATUS} AS status
  FROM user_visit_action u, p
  JOIN city_info c ON c.city_id = {_CITY_ID}
  JOIN product_info pr ON pr.product_id = u.click_product_id
  WHERE u.click_product_id IS NOT NULL AND (p.sd IS NULL OR u.date >= p.sd) AND (p.ed IS NULL OR u.date <= p.ed)
),
g AS (
  SELECT area, product_id, count(*) AS click_count,
         array_to_string(list_sort(list_distinct(list(CAST(city_id AS VARCHAR) || ':' || city_name))), ',') AS city_infos,
         max(product_name) AS product_name, max(status) AS status
  FROM e GROUP BY area, product_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rn FROM g)
SELECT CAST(2 AS INTEGER) AS task_id, area,
       CASE WHEN area IN ('华北', '华东') THEN 'A级' WHEN area IN ('华南', '华中') THEN 'B级'
            WHEN area IN ('西北', '西南') THEN 'C级' ELSE 'D级' END AS area_level,
       product_id, city_infos, click_count, product_name,
       CASE WHEN regexp_full_match(trim(status), '[+-]?[0-9]+') AND TRY_CAST(trim(status) AS INTEGER) = 0
            THEN 'ziying' ELSE 'disanfang' END AS product_status
FROM r WHERE rn <= 3"""

CITY_LABELS_SQL = """
SELECT city_id, coalesce(CAST(city_id AS VARCHAR), 'null') || ':' || coalesce(city_name, 'null') AS label,
       coalesce(CAST(city_id AS VARCHAR), 'null') || ':' || coalesce(area, 'null') AS area_label
FROM city_info"""

AREA_CITY_LISTS_SQL = """
SELECT area, coalesce(array_to_string(list_sort(list_distinct(list(city_name) FILTER (WHERE city_name IS NOT NULL))), ','), '') AS cities
FROM city_info GROUP BY area"""

PRODUCT_STATUS_FIELDS_SQL = """
SELECT product_id,
       json_extract_string(CASE WHEN json_valid(extend_info) THEN extend_info END, '$.product_status') AS product_status,
       json_extract_string(CASE WHEN json_valid(extend_info) THEN extend_info END, '$.weight_g') AS weight_g
FROM product_info"""

CLICK_PRODUCT_NAMES_SQL = """
SELECT u.session_id, u.action_time, u.click_product_id AS product_id,
       CASE WHEN pr.product_id IS NULL THEN '' ELSE pr.product_name END AS product_name
FROM user_visit_action u LEFT JOIN product_info pr ON pr.product_id = u.click_product_id
WHERE u.click_product_id IS NOT NULL"""
