"""Task-driven session analysis over the user action table.

Flow: scan (date range pushed to parquet) -> per-session profile -> join the
user profile -> task filter; then statistics, per-hour counts, a stratified
sample, the raw actions of the kept sessions, category counts and the top
categories and sessions. ``session_analysis_job`` runs it end to end and
stores five results tagged with the task id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import sessions as ops
from clicklens.plans.tasks import TaskParams, load_task
from clicklens.session import checkpointed
from clicklens.sources.sinks import read_task_result, write_task_result
from clicklens.sources.tables import read_table, spread


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "user_visit_action"))


def _conditions(p: TaskParams) -> dict:
    return dict(start_age=p.start_age, end_age=p.end_age, professionals=p.professionals,
                cities=p.cities, sex=p.sex, keywords=p.keywords, category_ids=p.category_ids)


def _filtered(spark: SparkSession, root: str, p: TaskParams) -> DataFrame:
    profiles = ops.session_aggregate(_actions(spark, root), p.start_date, p.end_date)
    enriched = ops.enrich_sessions(profiles, read_table(spark, root, "user_info"))
    return ops.filter_sessions(enriched, **_conditions(p))


def _details(spark: SparkSession, root: str, p: TaskParams, sessions: DataFrame) -> DataFrame:
    return ops.session_details(_actions(spark, root), sessions, p.start_date, p.end_date)


def session_aggregate(spark: SparkSession, root: str, start_date: str | None = None,
                      end_date: str | None = None) -> DataFrame:
    """Profile of every session in the (inclusive) date range."""
    return ops.session_aggregate(_actions(spark, root), start_date, end_date)


def enrich_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session profiles over the whole table with the user's profile."""
    profiles = ops.session_aggregate(_actions(spark, root))
    return ops.enrich_sessions(profiles, read_table(spark, root, "user_info"))


def filter_sessions(spark: SparkSession, root: str, task_id: int = 3) -> DataFrame:
    """Enriched sessions passing the task's conditions."""
    return _filtered(spark, root, load_task(spark, root, task_id))


def session_length_stats(spark: SparkSession, root: str, task_id: int = 3) -> DataFrame:
    """Share of the task's sessions in each duration and step-count bucket."""
    return ops.session_length_stats(filter_sessions(spark, root, task_id))


def sessions_per_hour(spark: SparkSession, root: str, task_id: int = 3) -> DataFrame:
    """Number of the task's sessions starting in each date and hour."""
    return ops.sessions_per_hour(filter_sessions(spark, root, task_id))


def sample_sessions(spark: SparkSession, root: str, task_id: int = 3, total: int = 1500,
                    seed: int = 0) -> DataFrame:
    """Stratified sample of the task's sessions, stored as the task's
    ``session_random_extract`` result; returns the stored rows."""
    sample = ops.sample_sessions(checkpointed(filter_sessions(spark, root, task_id)), total, seed)
    write_task_result(sample, "session_random_extract", task_id)
    return read_task_result(spark, "session_random_extract", task_id).drop("task_id")


def session_details(spark: SparkSession, root: str, task_id: int = 3) -> DataFrame:
    """All raw actions, in the task's date range, of the sessions that pass its filter."""
    p = load_task(spark, root, task_id)
    return _details(spark, root, p, _filtered(spark, root, p))


def category_counts(spark: SparkSession, root: str, task_id: int = 3) -> DataFrame:
    """Clicks, orders and payments per category over the task's session actions."""
    return ops.category_counts(session_details(spark, root, task_id))


def top_categories(spark: SparkSession, root: str, task_id: int = 3, n: int = 10) -> DataFrame:
    """The task's ``n`` categories with most clicks, then orders, then payments."""
    return ops.top_categories(category_counts(spark, root, task_id), n)


def top_sessions_per_category(spark: SparkSession, root: str, task_id: int = 3,
                              n: int = 10) -> DataFrame:
    """Top sessions per top category, stored as ``top10_session`` with the
    actions of those sessions stored as ``session_detail``."""
    counts = checkpointed(ops.session_category_counts(session_details(spark, root, task_id)))
    top = ops.top_sessions_per_category(counts, ops.top_categories(ops.category_totals(counts), n), n)
    write_task_result(top, "top10_session", task_id)
    stored = read_task_result(spark, "top10_session", task_id)
    write_task_result(_details(spark, root, load_task(spark, root, task_id), stored), "session_detail", task_id,
                      part="top_sessions")
    return stored.drop("task_id")


def touched_categories(spark: SparkSession, root: str) -> DataFrame:
    """Distinct categories with the roles (click, order, pay) they appear in."""
    return ops.touched_categories(_actions(spark, root))


def run_session_analysis(spark: SparkSession, root: str, task_id: int = 3, n: int = 10,
                         sample_total: int = 1500, seed: int = 0) -> dict[str, str]:
    """Run the whole analysis for one task and store its five results.

    The filtered sessions and their counts per category are each checkpointed
    once (to the shared ``spark.checkpoint.dir``), which cuts lineage and lets
    the branches reuse them; a lost executor re-reads the checkpoint instead
    of recomputing the scan and joins. Raw actions are read again only for the
    few sessions picked at the end. A missing task raises before any write.
    """
    p = load_task(spark, root, task_id)
    sessions = checkpointed(_filtered(spark, root, p))
    counts = checkpointed(ops.session_category_counts(_details(spark, root, p, sessions)))
    paths = {
        "session_aggr_stat": write_task_result(ops.session_length_stats(sessions), "session_aggr_stat", task_id),
        "session_random_extract": write_task_result(
            ops.sample_sessions(sessions, sample_total, seed), "session_random_extract", task_id),
    }
    top = ops.top_categories(ops.category_totals(counts), n)
    paths["top10_category"] = write_task_result(top, "top10_category", task_id)
    stored_top = read_task_result(spark, "top10_category", task_id).drop("task_id")
    paths["top10_session"] = write_task_result(
        ops.top_sessions_per_category(counts, stored_top, n), "top10_session", task_id)
    picked = (read_task_result(spark, "session_random_extract", task_id).select("session_id")
              .unionByName(read_task_result(spark, "top10_session", task_id).select("session_id"))
              .distinct())
    paths["session_detail"] = write_task_result(
        _details(spark, root, p, picked), "session_detail", task_id, part="analysis")
    return paths


def session_analysis_job(spark: SparkSession, root: str, task_id: int = 3) -> DataFrame:
    """Run the analysis and return the stored top categories of the task."""
    run_session_analysis(spark, root, task_id)
    return read_task_result(spark, "top10_category", task_id).select(
        F.col("task_id").cast("int"), "category_id", "click_count", "order_count", "pay_count")


# Check SQL (DuckDB): the tests compare the queries above with it.

def filtered_sessions_sql(task_id: int = 3) -> str:
    """CTEs p (task parameters), a (actions in range), s (profiles),
    e (enriched) and f (filtered) for one task."""
    return f"""
p AS (
  SELECT TRY_CAST(nullif(json_extract_string(j, '$.startDate[0]'), '') AS DATE) AS sd,
         TRY_CAST(nullif(json_extract_string(j, '$.endDate[0]'), '') AS DATE) AS ed,
         TRY_CAST(nullif(json_extract_string(j, '$.startAge[0]'), '') AS INTEGER) AS sa,
         TRY_CAST(nullif(json_extract_string(j, '$.endAge[0]'), '') AS INTEGER) AS ea,
         nullif(json_extract_string(j, '$.sex[0]'), '') AS sx,
         string_split(nullif(json_extract_string(j, '$.professionals[0]'), ''), ',') AS profs,
         string_split(nullif(json_extract_string(j, '$.cities[0]'), ''), ',') AS cts,
         string_split(nullif(json_extract_string(j, '$.keywords[0]'), ''), ',') AS kws,
         list_filter(list_transform(string_split(nullif(json_extract_string(j, '$.categoryIds[0]'), ''), ','),
                                    lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS cats
  FROM (SELECT CASE WHEN json_valid(task_param) THEN task_param END AS j FROM task WHERE task_id = {task_id})
),
a AS (
  SELECT u.* FROM user_visit_action u, p
  WHERE (p.sd IS NULL OR u.date >= strftime(p.sd, '%Y-%m-%d'))
    AND (p.ed IS NULL OR u.date <= strftime(p.ed, '%Y-%m-%d'))
),
s AS (
  SELECT session_id, min(user_id) AS user_id,
         coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []::VARCHAR[]) AS search_keywords,
         coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
         min(ts) AS start_time,
         CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS visit_length,
         count(*) AS step_length
  FROM (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM a)
  WHERE ts IS NOT NULL
  GROUP BY session_id
),
e AS (
  SELECT s.*, u.age, u.professional, u.city, u.sex FROM s JOIN user_info u USING (user_id)
),
f AS (
  SELECT e.* FROM e, p
  WHERE (p.sa IS NULL OR p.ea IS NULL OR coalesce(e.age BETWEEN p.sa AND p.ea, false))
    AND (p.profs IS NULL OR coalesce(list_contains(p.profs, e.professional), false))
    AND (p.cts IS NULL OR coalesce(list_contains(p.cts, e.city), false))
    AND (p.sx IS NULL OR coalesce(e.sex = p.sx, false))
    AND (p.kws IS NULL OR len(list_intersect(e.search_keywords, p.kws)) > 0)
    AND (p.cats IS NULL OR len(p.cats) = 0 OR len(list_intersect(e.click_category_ids, p.cats)) > 0)
),
d AS (
  SELECT a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword, a.click_category_id,
         a.click_product_id, a.order_category_ids, a.order_product_ids, a.pay_category_ids, a.pay_product_ids
  FROM a WHERE a.session_id IN (SELECT session_id FROM f)
),
roles AS (
  SELECT click_category_id AS category_id, 'click' AS role FROM d WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), 'order' FROM (SELECT unnest(string_split(order_category_ids, ',')) AS x FROM d)
  WHERE regexp_full_match(trim(x), '[+-]?[0-9]+')
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), 'pay' FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS x FROM d)
  WHERE regexp_full_match(trim(x), '[+-]?[0-9]+')
),
cc AS (
  SELECT category_id,
         count(*) FILTER (WHERE role = 'click') AS click_count,
         count(*) FILTER (WHERE role = 'order') AS order_count,
         count(*) FILTER (WHERE role = 'pay') AS pay_count
  FROM roles WHERE category_id IS NOT NULL GROUP BY category_id
)"""


def _stats_select() -> str:
    cols = []
    for name, lo, hi in ops.DURATION_BUCKETS + ops.STEP_BUCKETS:
        src = "visit_length" if name.startswith("visit") else "step_length"
        cond = f"{src} >= {lo}" if hi is None else f"{src} BETWEEN {lo} AND {hi}"
        cols.append(f"CASE WHEN count(*) = 0 THEN NULL ELSE "
                    f"floor((200 * count(*) FILTER (WHERE {cond}) + count(*)) / (2 * count(*))) / 100.0 END AS {name}")
    return ",\n  ".join(cols)


SESSION_AGGREGATE_SQL = """
SELECT session_id, min(user_id) AS user_id,
       coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []::VARCHAR[]) AS search_keywords,
       coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
       min(ts) AS start_time,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS visit_length,
       count(*) AS step_length
FROM (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_visit_action)
WHERE ts IS NOT NULL
GROUP BY session_id
"""

ENRICH_SESSIONS_SQL = f"""
WITH s AS ({SESSION_AGGREGATE_SQL})
SELECT s.*, u.age, u.professional, u.city, u.sex FROM s JOIN user_info u USING (user_id)
"""

FILTER_SESSIONS_SQL = f"WITH {filtered_sessions_sql()} SELECT * FROM f"
SESSION_DETAILS_SQL = f"WITH {filtered_sessions_sql()} SELECT * FROM d"
CATEGORY_COUNTS_SQL = f"WITH {filtered_sessions_sql()} SELECT * FROM cc"
TOP_CATEGORIES_SQL = (f"WITH {filtered_sessions_sql()} SELECT * FROM cc "
                      "ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10")
SESSIONS_PER_HOUR_SQL = (f"WITH {filtered_sessions_sql()} SELECT CAST(start_time AS DATE) AS date, "
                         "CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count FROM f GROUP BY 1, 2")
SESSION_LENGTH_STATS_SQL = (f"WITH {filtered_sessions_sql()} SELECT count(*) AS session_count,\n  "
                            f"{_stats_select()}\nFROM f")
TOP_SESSIONS_PER_CATEGORY_SQL = f"""WITH {filtered_sessions_sql()},
top AS (SELECT category_id FROM cc ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
pairs AS (SELECT click_category_id AS category_id, session_id, count(*) AS click_count
          FROM d WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY 1, 2)
SELECT category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn FROM pairs)
WHERE rn <= 10
"""
SESSION_ANALYSIS_JOB_SQL = (f"WITH {filtered_sessions_sql()} SELECT CAST(3 AS INTEGER) AS task_id, * FROM cc "
                            "ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10")
TOUCHED_CATEGORIES_SQL = """
WITH roles AS (
  SELECT click_category_id AS category_id, 'click' AS role FROM user_visit_action WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), 'order' FROM (SELECT unnest(string_split(order_category_ids, ',')) AS x FROM user_visit_action)
  WHERE regexp_full_match(trim(x), '[+-]?[0-9]+')
  UNION ALL
  SELECT TRY_CAST(trim(x) AS BIGINT), 'pay' FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS x FROM user_visit_action)
  WHERE regexp_full_match(trim(x), '[+-]?[0-9]+')
)
SELECT category_id, list_sort(list_distinct(list(role))) AS roles FROM roles
WHERE category_id IS NOT NULL GROUP BY category_id
"""
