"""Queries on what users do over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import ads as ad_ops
from clicklens.operators import journeys as ops
from clicklens.plans.ads import FEED_TABLE, PARSED_CLICKS_SQL
from clicklens.session import checkpointed, fresh_dir
from clicklens.sources.tables import read_table, spread


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "user_visit_action"))


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users who clicked, then ordered, then paid for each product."""
    return ops.product_funnel(_actions(spark, root))


def ad_attribution_job(spark: SparkSession, root: str, hours: int = 24, target: str | None = None) -> DataFrame:
    """Credit each payment to the ad its user clicked last within ``hours``.

    Writes the clicks, the credited payments and the report per ad below
    ``target`` (a new folder by default) and returns the report.
    """
    target = target or fresh_dir(spark, "ad-attribution")
    clicks = ad_ops.clicks(spread(read_table(spark, root, FEED_TABLE))).select("user_id", "ad_id", F.col("epoch_ms").alias("ms"))
    results = {
        "clicks": lambda: clicks,
        "payments": lambda: ops.credited_payments(ops.payments(_actions(spark, root)), spark.read.parquet(f"{target}/clicks"), hours),
        "report": lambda: ops.ad_effect(*(spark.read.parquet(f"{target}/{name}") for name in ("clicks", "payments"))),
    }
    for name, result in results.items():
        result().write.mode("overwrite").parquet(f"{target}/{name}")
    return spark.read.parquet(f"{target}/report")


def products_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that sessions ordered together, with their lift."""
    return ops.ordered_together(checkpointed(ops.basket_lines(_actions(spark, root))))


# Check SQL (DuckDB): the tests compare the queries above with it.

_TIMED = r"""
SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_visit_action
WHERE regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}')
  AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""


def _ids(column: str) -> str:
    return (f"list_transform(list_filter(string_split({column}, ','), lambda x: regexp_full_match(trim(x), '[+-]?[0-9]+')), "
            f"lambda x: TRY_CAST(trim(x) AS BIGINT))")


PRODUCT_FUNNEL_SQL = f"""
WITH e AS ({_TIMED}),
c AS (SELECT user_id, click_product_id AS id, min(ts) AS t FROM e WHERE click_product_id IS NOT NULL GROUP BY ALL),
o AS (SELECT user_id, id, min(ts) AS t FROM (SELECT user_id, ts, unnest({_ids('order_product_ids')}) AS id FROM e) x
      JOIN c USING (user_id, id) WHERE ts >= c.t GROUP BY ALL),
p AS (SELECT DISTINCT user_id, id FROM (SELECT user_id, ts, unnest({_ids('pay_product_ids')}) AS id FROM e) x
      JOIN o USING (user_id, id) WHERE ts >= o.t)
SELECT id AS product_id, count(*) AS clicked, (SELECT count(*) FROM o WHERE o.id = c.id) AS ordered,
       (SELECT count(*) FROM p WHERE p.id = c.id) AS paid
FROM c GROUP BY id"""

AD_ATTRIBUTION_JOB_SQL = f"""
WITH c AS (SELECT user_id, ad_id, epoch_ms(event_ts) AS ms FROM ({PARSED_CLICKS_SQL})),
p AS (SELECT row_number() OVER () AS payment, user_id, epoch_ms(ts) AS ms FROM ({_TIMED}) WHERE len({_ids('pay_product_ids')}) > 0),
credited AS (
  SELECT payment, p.user_id, ad_id FROM p JOIN c ON c.user_id = p.user_id AND c.ms BETWEEN p.ms - 86400000 AND p.ms
  QUALIFY row_number() OVER (PARTITION BY payment ORDER BY c.ms DESC, ad_id) = 1)
SELECT ad_id, clicks, coalesce(payments, 0) AS payments, coalesce(payers, 0) AS payers
FROM (SELECT ad_id, count(*) AS clicks FROM c GROUP BY ad_id)
LEFT JOIN (SELECT ad_id, count(*) AS payments, count(DISTINCT user_id) AS payers FROM credited GROUP BY ad_id) USING (ad_id)"""

PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH l AS (SELECT DISTINCT session_id, id FROM (SELECT session_id, unnest({_ids('order_product_ids')}) AS id FROM user_visit_action)
           WHERE id IS NOT NULL),
n AS (SELECT id, count(*) AS baskets FROM l GROUP BY id),
t AS (SELECT a.id AS a, b.id AS b, count(*) AS together FROM l a JOIN l b USING (session_id) WHERE a.id < b.id GROUP BY ALL)
SELECT a AS product_a, b AS product_b, together, x.baskets AS baskets_a, y.baskets AS baskets_b,
       together * (SELECT count(DISTINCT session_id) FROM l)::DOUBLE / (x.baskets::DOUBLE * y.baskets) AS lift
FROM t JOIN n x ON x.id = a JOIN n y ON y.id = b"""
