"""Queries over the raw action table: repeats, id-list lines, order
reconciliation, time columns, packed records, skew-aware per-user jobs and
the validated ingest into a date-partitioned table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.operators import actions as ops
from clicklens.operators import activity, ads
from clicklens.operators import sessions as session_ops
from clicklens.operators import skew
from clicklens.plans.ads import PARSED_CLICKS_SQL
from clicklens.session import checkpointed, shared_dir
from clicklens.sources.sinks import sink_bucketed
from clicklens.sources.tables import SCHEMAS, read_table, spread, table_path


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_visit_action")


def dedupe_visit_actions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the action table over all 13 columns."""
    return ops.dedupe_rows(_actions(spark, root))


def order_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed product of every order or payment action, with its role and 1-based place in the
    list."""
    return ops.order_product_lines(_actions(spark, root))


def paid_orders_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per session: distinct ordered and paid product ids, whether they agree, and the ordered ids never paid."""
    return ops.paid_orders_reconcile(_actions(spark, root))


def visit_time_columns(spark: SparkSession, root: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Typed action time, hour and day keys, and the distance in seconds to ``as_of``."""
    return ops.visit_time_columns(_actions(spark, root), as_of)


def unpack_session_records(spark: SparkSession, root: str) -> DataFrame:
    """Session profiles packed as ``key=value|...`` records, read back, and rewritten with one field replaced."""
    return ops.unpack_session_records(session_ops.session_aggregate(_actions(spark, root)))


def hot_user_keys(spark: SparkSession, root: str, fraction: float = 0.05) -> DataFrame:
    """Users holding at least ``fraction`` of all actions, ranked by frequency."""
    return skew.hot_keys(_actions(spark, root), "user_id", fraction)


def user_action_counts_skewed(spark: SparkSession, root: str) -> DataFrame:
    """Actions, distinct sessions and first and last date per user, computed in two phases so a hot user is
    spread out."""
    return skew.per_user_activity(_actions(spark, root))


def actions_with_users_skewed(spark: SparkSession, root: str, fraction: float = 0.05) -> DataFrame:
    """Every action with its user's profile. Hot users (by frequency) are
    salted over several partitions; the result equals the plain inner join."""
    actions = _actions(spark, root).select("session_id", "action_time", "page_id", "user_id")
    users = read_table(spark, root, "user_info").select("user_id", "age", "professional", "city", "sex")
    hot = skew.hot_keys(actions, "user_id", fraction)
    return (skew.salted_join(actions, users, "user_id", hot, "inner")
            .select("session_id", "action_time", "page_id", "user_id", "age", "professional", "city", "sex"))


def daily_top_keywords(spark: SparkSession, root: str, n: int = 3, start_date: str | None = None,
                       end_date: str | None = None) -> DataFrame:
    """The ``n`` keywords that the most users searched for on each day; ties
    go by number of searches, then by keyword."""
    found = _actions(spark, root).where(F.col("search_keyword") != "")
    for bound, test in ((start_date, F.col("date") >= start_date), (end_date, F.col("date") <= end_date)):
        found = found.where(test) if bound else found
    # Per user first: a user with very many searches is one row per keyword.
    per_user = found.groupBy("date", F.col("search_keyword").alias("keyword"), "user_id").agg(F.count("*").alias("n"))
    counts = per_user.groupBy("date", "keyword").agg(F.count("*").alias("user_count"), F.sum("n").alias("search_count"))
    order = Window.partitionBy("date").orderBy(F.desc("user_count"), F.desc("search_count"), "keyword")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def user_product_batches(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """Each user's distinct clicked products in ascending order, cut into
    batches of ``size`` ids for bulk lookups. Products are numbered per user,
    so no user's whole list is gathered."""
    clicked = _actions(spark, root).where("click_product_id is not null").select("user_id", "click_product_id").distinct()
    if size < 1:
        clicked, size = clicked.limit(0), 1
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("click_product_id"))
    return clicked.withColumn("batch", F.floor((place - 1) / size).cast("int") + 1).groupBy("user_id", "batch").agg(
        F.array_sort(F.collect_list("click_product_id")).alias("product_ids"))


def ingest_visit_actions(spark: SparkSession, root: str, target: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Validate, type and de-duplicate raw actions into a date-partitioned table.

    Invalid rows go unchanged, with a reason, to a quarantine table, where
    each source has a part of its own. The typed table is overwritten for the
    dates that a load contains, so a rerun changes neither. Returns the written rows of the dates this run wrote.
    """
    raw = spread(spark.read.schema(SCHEMAS["user_visit_action"]).parquet(table_path(root, "user_visit_action")))
    target = target or shared_dir(spark, "tables", "visit_actions")
    quarantine = quarantine or shared_dir(spark, "tables", "visit_actions_quarantine")
    # Both tables come from one de-duplicated, validated pass, written once to the shared folder.
    # Ranges of (date, session) give each task a contiguous slice of one or two
    # dates, so every date is written as a few large files without another shuffle.
    checked = checkpointed(ops.with_validation(raw, ranges=["date", "session_id"]))
    valid, bad = ops.split_validated(checked)
    valid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(target)
    load = hashlib.md5(table_path(root, "user_visit_action").encode()).hexdigest()
    bad.write.mode("overwrite").partitionBy("reason").parquet(f"{quarantine}/load={load}")
    spark.catalog.refreshByPath(target)
    spark.catalog.refreshByPath(quarantine)
    # One row per calendar day written: bounded by the date range, not the data.
    dates = [r.date for r in valid.select("date").distinct().collect()]
    stored = spark.read.parquet(target).withColumn("date", F.col("date").cast("date"))
    return (stored.where(F.col("date").isin(dates))
            .select("action_ts", "date", "user_id", "session_id", "page_id", "search_keyword",
                    "click_category_id", "click_product_id", *ops.ID_LIST_COLUMNS, "city_id"))


def user_activity_join_job(spark: SparkSession, root: str, how: str = "outer", buckets: int | None = None) -> DataFrame:
    """Daily shop actions and ad clicks per user, joined from two stored tables
    with the same layout.

    Both are stored as counts per session and per ad, divided by user and date,
    so that a user with very many actions fills no bucket alone.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = [sink_bucketed(counts, activity.USER_DAY, name, buckets) for name, counts in (
        ("user-actions", activity.session_days(read_table(spark, root, "user_visit_action"))),
        ("user-ad-clicks", activity.ad_days(ads.clicks(read_table(spark, root, "ad_click_log")))))]
    return activity.user_activity(*stored, how)


# Check SQL (DuckDB): the tests compare the queries above with it.

_NUM = "regexp_full_match(trim({x}), '[+-]?[0-9]+')"

DEDUPE_VISIT_ACTIONS_SQL = "SELECT DISTINCT * FROM user_visit_action"

ORDER_PRODUCT_LINES_SQL = """
WITH e AS (
  SELECT session_id, action_time, 'order' AS role, string_split(order_product_ids, ',') AS l FROM user_visit_action
  WHERE order_product_ids IS NOT NULL
  UNION ALL
  SELECT session_id, action_time, 'pay', string_split(pay_product_ids, ',') FROM user_visit_action
  WHERE pay_product_ids IS NOT NULL
), k AS (
  SELECT session_id, action_time, role, list_filter(list_transform(l, lambda x: trim(x)), lambda x: x <> '') AS l FROM e
), u AS (
  SELECT session_id, action_time, role, unnest(range(1, len(l) + 1)) AS position, l FROM k
)
SELECT session_id, action_time, role, CAST(position AS INTEGER) AS position,
       CASE WHEN regexp_full_match(l[position], '[+-]?[0-9]+') THEN TRY_CAST(l[position] AS BIGINT) END AS product_id
FROM u"""

PAID_ORDERS_RECONCILE_SQL = """
WITH e AS (
  SELECT session_id, 'order' AS role, trim(unnest(string_split(order_product_ids, ','))) AS x FROM user_visit_action
  UNION ALL
  SELECT session_id, 'pay', trim(unnest(string_split(pay_product_ids, ','))) FROM user_visit_action
), n AS (
  SELECT session_id, role, TRY_CAST(x AS BIGINT) AS id FROM e WHERE regexp_full_match(x, '[+-]?[0-9]+')
), g AS (
  SELECT session_id,
         coalesce(list_sort(list_distinct(list(id) FILTER (WHERE role = 'order'))), []::BIGINT[]) AS o,
         coalesce(list_sort(list_distinct(list(id) FILTER (WHERE role = 'pay'))), []::BIGINT[]) AS p
  FROM n GROUP BY session_id
)
SELECT session_id, o AS ordered_products, p AS paid_products, len(o) = len(p) AS same_size,
       (len(o) > 0 AND len(p) > 0 AND o = p) AS same_members,
       array_to_string(list_filter(o, lambda x: NOT list_contains(p, x)), ',') AS unpaid
FROM g"""

VISIT_TIME_COLUMNS_SQL = """
WITH t AS (SELECT session_id, action_time, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_visit_action)
SELECT session_id, action_time, ts AS action_ts, strftime(ts, '%Y-%m-%d_%H') AS date_hour,
       strftime(ts, '%Y%m%d') AS day_key,
       CAST(epoch(TIMESTAMP '2024-04-01 00:00:00') - epoch(ts) AS BIGINT) AS seconds_before_as_of,
       ts < TIMESTAMP '2024-04-01 00:00:00' AS before_as_of
FROM t"""

UNPACK_SESSION_RECORDS_SQL = """
WITH s AS (
  SELECT session_id,
         coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []::VARCHAR[]) AS kw,
         coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS cats,
         min(ts) AS st, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS vl, count(*) AS sl
  FROM (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_visit_action)
  WHERE ts IS NOT NULL GROUP BY session_id
)
SELECT session_id,
       'sessionid=' || session_id || '|searchKeywords=' || array_to_string(kw, ',') || '|clickCategoryIds=' ||
       array_to_string(cats, ',') || '|visitLength=' || vl || '|stepLength=' || sl || '|startTime=' ||
       strftime(st, '%Y-%m-%d %H:%M:%S') AS packed,
       vl AS visit_length, sl AS step_length,
       'sessionid=' || session_id || '|searchKeywords=' || array_to_string(kw, ',') || '|clickCategoryIds=' ||
       array_to_string(cats, ',') || '|visitLength=' || vl || '|stepLength=' || len(cats) || '|startTime=' ||
       strftime(st, '%Y-%m-%d %H:%M:%S') AS updated
FROM s"""

HOT_USER_KEYS_SQL = """
WITH c AS (SELECT user_id, count(*) AS action_count FROM user_visit_action GROUP BY user_id),
t AS (SELECT count(*) AS total FROM user_visit_action)
SELECT user_id, action_count, action_count / total AS share FROM c, t WHERE action_count >= 0.05 * total"""

USER_ACTION_COUNTS_SKEWED_SQL = """
SELECT user_id, count(*) AS action_count, count(DISTINCT session_id) AS session_count,
       min(date) AS first_date, max(date) AS last_date
FROM user_visit_action GROUP BY user_id"""

ACTIONS_WITH_USERS_SKEWED_SQL = """
SELECT a.session_id, a.action_time, a.page_id, a.user_id, u.age, u.professional, u.city, u.sex
FROM user_visit_action a JOIN user_info u USING (user_id)"""


def sessions_skew_split_join(spark: SparkSession, root: str, fraction: float = 0.05) -> DataFrame:
    """Session profiles joined to users through the hot-key split join: the
    sessions of frequent users join a broadcast of those users' profiles, the
    rest take a shuffle join. Equals the plain enrichment."""
    profiles = session_ops.session_aggregate(_actions(spark, root))
    users = read_table(spark, root, "user_info").select("user_id", *session_ops.USER_COLUMNS)
    hot = skew.hot_keys(profiles, "user_id", fraction)
    return (skew.skew_split_join(profiles, users, "user_id", hot)
            .select(*session_ops.PROFILE_COLUMNS, *session_ops.USER_COLUMNS))


def user_page_totals_salted(spark: SparkSession, root: str, salts: int = 16) -> DataFrame:
    """Count, sum, min and max of page ids per user, aggregated in two phases
    over (user, salt) and then user, so a hot user is spread over ``salts``
    tasks before its partial results are merged."""
    out = skew.salted_aggregate(_actions(spark, root), "user_id", "page_id", salts)
    return out.select("user_id", F.col("count").alias("pages"), F.col("sum").alias("page_sum"),
                      F.col("min").alias("min_page"), F.col("max").alias("max_page"))


SESSIONS_SKEW_SPLIT_JOIN_SQL = """
WITH s AS (
  SELECT session_id, min(user_id) AS user_id,
         coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []::VARCHAR[]) AS search_keywords,
         coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
         min(ts) AS start_time, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS visit_length, count(*) AS step_length
  FROM (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_visit_action)
  WHERE ts IS NOT NULL GROUP BY session_id
)
SELECT s.*, u.age, u.professional, u.city, u.sex FROM s JOIN user_info u USING (user_id)"""

USER_PAGE_TOTALS_SALTED_SQL = """
SELECT user_id, count(page_id) AS pages, sum(page_id) AS page_sum, min(page_id) AS min_page, max(page_id) AS max_page
FROM user_visit_action GROUP BY user_id"""

DAILY_TOP_KEYWORDS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY user_count DESC, search_count DESC, keyword)::INT AS rank
  FROM (SELECT date, search_keyword AS keyword, count(DISTINCT user_id) AS user_count, count(*) AS search_count
        FROM user_visit_action WHERE search_keyword <> '' GROUP BY ALL))
WHERE rank <= 3
"""

USER_PRODUCT_BATCHES_SQL = """
SELECT user_id, batch::INT AS batch, list(click_product_id ORDER BY click_product_id) AS product_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY click_product_id) - 1) // 10 + 1 AS batch
      FROM (SELECT DISTINCT user_id, click_product_id FROM user_visit_action WHERE click_product_id IS NOT NULL))
GROUP BY user_id, batch
"""

USER_ACTIVITY_JOIN_JOB_SQL = f"""
WITH a AS (SELECT user_id, TRY_CAST(date AS DATE) AS date, count(*) AS actions, count(DISTINCT session_id) AS sessions
           FROM user_visit_action WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL
           GROUP BY 1, 2),
c AS (SELECT user_id, date, count(*) AS ad_clicks, count(DISTINCT ad_id) AS ads FROM ({PARSED_CLICKS_SQL}) GROUP BY 1, 2)
SELECT user_id, date, actions, sessions, ad_clicks, ads FROM a FULL JOIN c USING (user_id, date)"""
