"""Product clicks by region: valid clicks joined to the city and product
dimensions, per-area counts with city lists, and the top products per area."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.parsing import json_field, whole_number
from clicklens.operators.sessions import in_date_range

# Area level by region name (Chinese region names as stored in city_info).
AREA_LEVELS = {"华北": "A级", "华东": "A级", "华南": "B级", "华中": "B级", "西北": "C级", "西南": "C级"}
OTHER_AREA_LEVEL = "D级"
# Product status 0 is own stock; anything else is a third-party product.
OWN_STOCK, THIRD_PARTY = "ziying", "disanfang"


def label_pair(id_col: Column | str, name_col: Column | str, sep: str = ":") -> Column:
    """``id<sep>name`` with a null part printed as ``null`` (the SQL helper
    ``concat_long_string``)."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    n = F.col(name_col) if isinstance(name_col, str) else name_col
    return F.concat(F.coalesce(i.cast("string"), F.lit("null")), F.lit(sep),
                    F.coalesce(n.cast("string"), F.lit("null")))


def group_concat_distinct(col: Column | str) -> Column:
    """Aggregate: distinct non-null values sorted as text and joined by
    commas; empty string when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_join(F.sort_array(F.collect_set(c.cast("string"))), ",")


def product_clicks(actions: DataFrame, start_date: str | None = None,
                   end_date: str | None = None) -> DataFrame:
    """Clicks in range with a product and a numeric city id."""
    a = in_date_range(actions, start_date, end_date)
    return (a.where(F.col("click_product_id").isNotNull())
            .select("action_time", whole_number("city_id").alias("city_id"),
                    F.col("click_product_id").alias("product_id"))
            .where(F.col("city_id").isNotNull()))


def clicks_with_cities(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks joined to their city (unknown cities drop out)."""
    return clicks.join(cities.select("city_id", "city_name", "area"), "city_id", "inner")


def enrich_product_clicks(clicks: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Star join of clicks with city and product; unmatched clicks drop out.
    Both dimensions are small per row; Spark broadcasts them when their
    measured size allows and shuffles otherwise."""
    p = products.select("product_id", "product_name",
                        json_field("extend_info", "product_status").alias("product_status"))
    return (clicks_with_cities(clicks, cities).join(p, "product_id", "inner")
            .select("action_time", "city_id", "city_name", "area", "product_id",
                    "product_name", "product_status"))


def area_product_clicks(clicks_cities: DataFrame) -> DataFrame:
    """Clicks per (area, product) with their distinct ``id:name`` cities."""
    return clicks_cities.groupBy("area", "product_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        group_concat_distinct(label_pair("city_id", "city_name")).alias("city_infos"))


def area_level(area: Column, levels: Mapping[str, str] = AREA_LEVELS,
               default: str = OTHER_AREA_LEVEL) -> Column:
    """Level label of an area name; unlisted areas, null included, get ``default``."""
    expr = None
    for name, level in levels.items():
        expr = (F.when(area == name, level) if expr is None else expr.when(area == name, level))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def product_status_label(status_text: Column) -> Column:
    """Own-stock label when the status text reads as 0, else third-party."""
    return F.when(whole_number(status_text, "int") == 0, OWN_STOCK).otherwise(THIRD_PARTY)


def area_top_products(enriched_clicks: DataFrame, n: int = 3,
                      levels: Mapping[str, str] = AREA_LEVELS) -> DataFrame:
    """Top n products per area by clicks (ties by product id), labelled.

    The input is the star-joined clicks, so the product join comes before
    counting and ranking. The ``row_number() <= n`` filter lets Spark keep
    only n rows per area in each partition before the window's shuffle
    (WindowGroupLimit), so a handful of areas with many products do not
    funnel every row into one task.
    """
    counts = enriched_clicks.groupBy("area", "product_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        group_concat_distinct(label_pair("city_id", "city_name")).alias("city_infos"),
        F.max("product_name").alias("product_name"),
        F.max("product_status").alias("product_status"))
    w = Window.partitionBy("area").orderBy(F.desc("click_count"), F.asc("product_id"))
    ranked = counts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    return ranked.select("area", area_level(F.col("area"), levels).alias("area_level"), "product_id",
                         "city_infos", "click_count", "product_name",
                         product_status_label(F.col("product_status")).alias("product_status"))


def city_labels(cities: DataFrame, sep: str = ":") -> DataFrame:
    """``id<sep>name`` and ``id<sep>area`` labels of each city."""
    return cities.select("city_id", label_pair("city_id", "city_name", sep).alias("label"),
                         label_pair("city_id", "area", sep).alias("area_label"))


def area_city_lists(cities: DataFrame) -> DataFrame:
    """Distinct city names per area, sorted and comma-joined."""
    return cities.groupBy("area").agg(group_concat_distinct("city_name").alias("cities"))


def product_status_fields(products: DataFrame, fields=("product_status", "weight_g")) -> DataFrame:
    """Top-level JSON fields of ``extend_info`` as text."""
    return products.select("product_id", *[json_field("extend_info", f).alias(f) for f in fields])


def click_product_names(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Parent-child join: every click (child) stays; an unknown product gives
    an empty name. Duplicate parent ids, if any, collapse to max(name)."""
    parents = products.groupBy("product_id").agg(F.max("product_name").alias("product_name"),
                                                  F.lit(True).alias("_known"))
    clicks = actions.where(F.col("click_product_id").isNotNull()).select(
        "session_id", "action_time", F.col("click_product_id").alias("product_id"))
    j = clicks.join(parents, "product_id", "left")
    return j.select("session_id", "action_time", "product_id",
                    F.when(F.col("_known").isNull(), F.lit("")).otherwise(F.col("product_name"))
                    .alias("product_name"))
