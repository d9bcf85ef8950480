"""Relational and SQL queries: ordered broadcast join, averages, SQL over
registered views and registered helper functions, user string cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions import cleansing as C
from clicklens.functions.sql_helpers import register_sql_helpers
from clicklens.operators import relational as ops
from clicklens.sources.tables import read_table


def customer_orders_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Orders joined to their customers (customers broadcast when small), by customer then order."""
    return ops.customer_orders_sorted(read_table(spark, root, "orders"), read_table(spark, root, "customer"))


def customer_average_order(spark: SparkSession, root: str) -> DataFrame:
    """Number of priced orders and their mean price per customer."""
    return ops.average_by_key(read_table(spark, root, "orders"), "o_custkey", "o_totalprice",
                              "order_count", "avg_totalprice")


TEEN_USERS_QUERY = "SELECT user_id, name, age FROM user_info WHERE age BETWEEN :lo AND :hi"


def teen_users_sql(spark: SparkSession, root: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """SQL over a registered view, with the age bounds passed as parameters."""
    read_table(spark, root, "user_info").createOrReplaceTempView("user_info")
    return spark.sql(TEEN_USERS_QUERY, args={"lo": lo, "hi": hi})


# SQL text calling the registered helpers by name: each click's city label,
# product status, region label and lower-cased keyword.
CLICK_LABELS_QUERY = """
SELECT u.session_id,
       concat_long_string(c.city_id, c.city_name, ':') AS city_label,
       concat_long_string(c.city_id, c.area, ':') AS area_label,
       json_field(p.extend_info, 'product_status') AS product_status,
       lower_text(u.search_keyword) AS keyword_lower,
       u.action_time
FROM user_visit_action u
JOIN city_info c ON c.city_id = try_cast(u.city_id AS BIGINT)
LEFT JOIN product_info p ON p.product_id = u.click_product_id
"""


def sql_with_functions(spark: SparkSession, root: str, query: str = CLICK_LABELS_QUERY) -> DataFrame:
    """Register the tables as views and the helpers as SQL functions, then run
    SQL text that calls them by name."""
    for name in ("user_visit_action", "city_info", "product_info", "access_log"):
        read_table(spark, root, name).createOrReplaceTempView(name)
    register_sql_helpers(spark)
    return spark.sql(query)


def normalize_user_strings(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased profession, missing-profession flag, city without edge commas and two-digit age text."""
    users = read_table(spark, root, "user_info")
    return users.select("user_id", C.lower_text("professional").alias("professional_lower"),
                        C.is_missing("professional").alias("professional_missing"),
                        C.strip_edge_commas("city").alias("city_clean"),
                        C.pad2("age").alias("age_text"))


# Check SQL (DuckDB): the tests compare the queries above with it.

CUSTOMER_ORDERS_SORTED_SQL = """
SELECT c.c_custkey, c.c_name, o.o_orderkey, o.o_totalprice
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey ORDER BY c.c_custkey, o.o_orderkey"""

CUSTOMER_AVERAGE_ORDER_SQL = """
SELECT o_custkey, count(o_totalprice) AS order_count, avg(o_totalprice) AS avg_totalprice
FROM orders WHERE o_totalprice IS NOT NULL GROUP BY o_custkey"""

TEEN_USERS_SQL = "SELECT user_id, name, age FROM user_info WHERE age BETWEEN 13 AND 19"

SQL_WITH_FUNCTIONS_SQL = """
SELECT u.session_id,
       coalesce(CAST(c.city_id AS VARCHAR), 'null') || ':' || coalesce(c.city_name, 'null') AS city_label,
       coalesce(CAST(c.city_id AS VARCHAR), 'null') || ':' || coalesce(c.area, 'null') AS area_label,
       json_extract_string(CASE WHEN json_valid(p.extend_info) THEN p.extend_info END, '$.product_status') AS product_status,
       lower(u.search_keyword) AS keyword_lower,
       u.action_time
FROM user_visit_action u
JOIN city_info c ON c.city_id = TRY_CAST(u.city_id AS BIGINT)
LEFT JOIN product_info p ON p.product_id = u.click_product_id"""

NORMALIZE_USER_STRINGS_SQL = """
SELECT user_id, lower(professional) AS professional_lower,
       (professional IS NULL OR professional = '') AS professional_missing,
       regexp_replace(regexp_replace(city, '^,', ''), ',$', '') AS city_clean,
       CASE WHEN length(CAST(age AS VARCHAR)) < 2 THEN lpad(CAST(age AS VARCHAR), 2, '0') ELSE CAST(age AS VARCHAR) END AS age_text
FROM user_info"""


def customer_orders_merge_outer(spark: SparkSession, root: str) -> DataFrame:
    """Full outer sort-merge join of customers and their orders: customers
    without orders and orders without a customer both stay."""
    c = read_table(spark, root, "customer").select(F.col("c_custkey").alias("custkey"), "c_name")
    o = read_table(spark, root, "orders").select(F.col("o_custkey").alias("custkey"), "o_orderkey", "o_totalprice")
    return ops.join_sort_merge(c, o, "custkey", "outer").select("custkey", "c_name", "o_orderkey", "o_totalprice")


CUSTOMER_ORDERS_MERGE_OUTER_SQL = """
SELECT coalesce(c.c_custkey, o.o_custkey) AS custkey, c.c_name, o.o_orderkey, o.o_totalprice
FROM customer c FULL OUTER JOIN orders o ON c.c_custkey = o.o_custkey"""
