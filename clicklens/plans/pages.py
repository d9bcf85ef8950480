"""Page-flow queries and the task-driven page conversion job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import pages as ops
from clicklens.plans.tasks import load_task
from clicklens.sources.sinks import read_task_result, write_task_result
from clicklens.sources.tables import read_table, spread

CONVERSION_TABLE = "page_split_convert_rate"


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "user_visit_action"))


def page_transitions(spark: SparkSession, root: str, flow: Sequence[int] = ops.DEFAULT_FLOW,
                     start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Occurrences of direct page moves that are adjacent steps of ``flow``."""
    return ops.page_transitions(_actions(spark, root), flow, start_date, end_date)


def page_conversion(spark: SparkSession, root: str, flow: Sequence[int] = ops.DEFAULT_FLOW,
                    start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Step-by-step conversion rates along ``flow``."""
    return ops.page_conversion(spark, _actions(spark, root), flow, start_date, end_date)


def page_conversion_job(spark: SparkSession, root: str, task_id: int = 1) -> DataFrame:
    """Conversion along the task's page flow in its date range, stored under
    the task. A missing or unreadable flow gives no rows and writes nothing."""
    p = load_task(spark, root, task_id)
    schema = "task_id int, step int, from_page bigint, to_page bigint, pv bigint, rate double"
    flow = p.page_flow
    if not flow or any(x is None for x in flow):
        return spark.createDataFrame([], schema)
    rates = ops.page_conversion(spark, _actions(spark, root), flow, p.start_date, p.end_date)
    write_task_result(rates, CONVERSION_TABLE, task_id)
    return read_task_result(spark, CONVERSION_TABLE, task_id).select(
        F.col("task_id").cast("int"), "step", "from_page", "to_page", "pv", "rate")


def collect_session_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each session's pages in time order as one list."""
    return ops.collect_session_pages(_actions(spark, root))


def session_pages_long(spark: SparkSession, root: str) -> DataFrame:
    """Each session's pages in time order as (session_id, position, page_id) rows."""
    return ops.session_pages_long(_actions(spark, root))


def actions_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Actions and distinct sessions per page id."""
    return ops.actions_per_page(_actions(spark, root))


# Check SQL (DuckDB): the tests compare the queries above with it.

_VIEWS = """v AS (
  SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM user_visit_action WHERE page_id IS NOT NULL {range}
), w AS (SELECT * FROM v WHERE ts IS NOT NULL),
m AS (SELECT page_id AS from_page,
             lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS to_page FROM w)"""


def _pairs_sql(flow) -> str:
    return ", ".join(f"({a}, {b})" for a, b in ops.flow_pairs(flow))


PAGE_TRANSITIONS_SQL = f"""WITH {_VIEWS.format(range='')}
SELECT from_page, to_page, count(*) AS pv FROM m
WHERE (from_page, to_page) IN ({_pairs_sql(ops.DEFAULT_FLOW)})
GROUP BY 1, 2"""

PAGE_CONVERSION_SQL = f"""WITH {_VIEWS.format(range='')},
steps AS (SELECT * FROM (VALUES {", ".join(f"({i + 1}, {a}, {b})" for i, (a, b) in enumerate(ops.flow_pairs(ops.DEFAULT_FLOW)))})
          AS t(step, from_page, to_page)),
pv AS (SELECT from_page, to_page, count(*) AS pv FROM m GROUP BY 1, 2),
sv AS (SELECT count(*) AS n FROM w WHERE page_id = {ops.DEFAULT_FLOW[0]}),
j AS (SELECT s.step, s.from_page, s.to_page, coalesce(pv.pv, 0) AS pv FROM steps s
      LEFT JOIN pv ON pv.from_page = s.from_page AND pv.to_page = s.to_page),
r AS (SELECT j.*, CASE WHEN step = 1 THEN (SELECT n FROM sv) ELSE lag(pv) OVER (ORDER BY step) END AS den FROM j)
SELECT CAST(step AS INTEGER) AS step, CAST(from_page AS BIGINT) AS from_page, CAST(to_page AS BIGINT) AS to_page,
       CAST(pv AS BIGINT) AS pv,
       CASE WHEN den = 0 THEN NULL ELSE floor((200 * pv + den) / (2 * den)) / 100.0 END AS rate
FROM r"""

PAGE_CONVERSION_JOB_SQL = """WITH p AS (
  SELECT TRY_CAST(nullif(json_extract_string(j, '$.startDate[0]'), '') AS DATE) AS sd,
         TRY_CAST(nullif(json_extract_string(j, '$.endDate[0]'), '') AS DATE) AS ed,
         list_transform(string_split(nullif(json_extract_string(j, '$.targe_page_flow[0]'), ''), ','),
                        lambda x: TRY_CAST(x AS BIGINT)) AS flow
  FROM (SELECT CASE WHEN json_valid(task_param) THEN task_param END AS j FROM task WHERE task_id = 1)
),
v AS (
  SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM user_visit_action, p
  WHERE page_id IS NOT NULL
    AND (p.sd IS NULL OR date >= strftime(p.sd, '%Y-%m-%d')) AND (p.ed IS NULL OR date <= strftime(p.ed, '%Y-%m-%d'))
), w AS (SELECT * FROM v WHERE ts IS NOT NULL),
m AS (SELECT page_id AS from_page,
             lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS to_page FROM w),
idx AS (SELECT unnest(range(1, len(flow))) AS i, flow FROM p WHERE flow IS NOT NULL),
steps AS (SELECT i AS step, flow[i] AS from_page, flow[i + 1] AS to_page FROM idx),
pv AS (SELECT from_page, to_page, count(*) AS pv FROM m GROUP BY 1, 2),
sv AS (SELECT count(*) AS n FROM w WHERE page_id = (SELECT flow[1] FROM p)),
j AS (SELECT s.step, s.from_page, s.to_page, coalesce(pv.pv, 0) AS pv FROM steps s
      LEFT JOIN pv ON pv.from_page = s.from_page AND pv.to_page = s.to_page),
r AS (SELECT j.*, CASE WHEN step = 1 THEN (SELECT n FROM sv) ELSE lag(pv) OVER (ORDER BY step) END AS den FROM j)
SELECT CAST(1 AS INTEGER) AS task_id, CAST(step AS INTEGER) AS step, CAST(from_page AS BIGINT) AS from_page,
       CAST(to_page AS BIGINT) AS to_page, CAST(pv AS BIGINT) AS pv,
       CASE WHEN den = 0 THEN NULL ELSE floor((200 * pv + den) / (2 * den)) / 100.0 END AS rate
FROM r"""

COLLECT_SESSION_PAGES_SQL = f"""WITH {_VIEWS.format(range='')}
SELECT session_id, list(page_id ORDER BY ts, page_id) AS pages FROM w GROUP BY session_id"""

ACTIONS_PER_PAGE_SQL = """SELECT page_id, count(*) AS action_count, count(DISTINCT session_id) AS session_count
FROM user_visit_action GROUP BY page_id"""

SESSION_PAGES_LONG_SQL = f"""WITH {_VIEWS.format(range='')}
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY ts, page_id) AS INTEGER) AS position, page_id
FROM w"""
