import pytest

from clicklens.plans import sessions as plans
from clicklens.plans import tasks
from tests.oracle import check, duck

PROFILE = ["session_id", "user_id", "search_keywords", "click_category_ids", "start_time",
           "visit_length", "step_length"]


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_session_aggregate(spark, root, con):
    check(plans.session_aggregate(spark, root), con, plans.SESSION_AGGREGATE_SQL, columns=PROFILE)


def test_enrich_sessions(spark, root, con):
    check(plans.enrich_sessions(spark, root), con, plans.ENRICH_SESSIONS_SQL,
          columns=PROFILE + ["age", "professional", "city", "sex"])


def test_filter_sessions(spark, root, con):
    check(plans.filter_sessions(spark, root), con, plans.FILTER_SESSIONS_SQL)


def test_session_details(spark, root, con):
    check(plans.session_details(spark, root), con, plans.SESSION_DETAILS_SQL)


def test_category_counts(spark, root, con):
    check(plans.category_counts(spark, root), con, plans.CATEGORY_COUNTS_SQL,
          columns=["category_id", "click_count", "order_count", "pay_count"])


def test_top_categories(spark, root, con):
    check(plans.top_categories(spark, root), con, plans.TOP_CATEGORIES_SQL, ordered=True)


def test_sessions_per_hour(spark, root, con):
    check(plans.sessions_per_hour(spark, root), con, plans.SESSIONS_PER_HOUR_SQL,
          columns=["date", "hour", "session_count"])


def test_session_length_stats(spark, root, con):
    check(plans.session_length_stats(spark, root), con, plans.SESSION_LENGTH_STATS_SQL)


def test_top_sessions_per_category(spark, root, con):
    check(plans.top_sessions_per_category(spark, root), con, plans.TOP_SESSIONS_PER_CATEGORY_SQL)


def test_touched_categories(spark, root, con):
    check(plans.touched_categories(spark, root), con, plans.TOUCHED_CATEGORIES_SQL)


def test_task_params(spark, root, con):
    check(tasks.task_params(spark, root), con, tasks.TASK_PARAMS_SQL)


def test_session_analysis_job_reruns(spark, root, con):
    first = plans.session_analysis_job(spark, root).collect()
    again = plans.session_analysis_job(spark, root)
    check(again, con, plans.SESSION_ANALYSIS_JOB_SQL)
    assert len(first) == again.count()


def test_missing_task_fails(spark, root):
    with pytest.raises(KeyError):
        plans.session_analysis_job(spark, root, task_id=999)


def test_sample_sessions_quota_law(spark, root, con):
    got = plans.sample_sessions(spark, root, total=300, seed=7)
    per_hour = {(str(r.d), r.h): r.n for r in got.selectExpr("to_date(start_time) AS d", "hour(start_time) AS h")
                .groupBy("d", "h").count().withColumnRenamed("count", "n").collect()}
    quotas = con.execute(f"""WITH {plans.filtered_sessions_sql()},
      h AS (SELECT CAST(start_time AS DATE) AS d, hour(start_time) AS h, count(*) AS n FROM f GROUP BY 1, 2),
      dd AS (SELECT d, sum(n) AS nd FROM h GROUP BY d),
      k AS (SELECT 300 // count(*) AS per_day FROM dd)
      SELECT CAST(h.d AS VARCHAR), h.h, least(h.n, (h.n * k.per_day) // dd.nd) AS q
      FROM h JOIN dd USING (d), k""").fetchall()
    want = {(d, h): q for d, h, q in quotas if q > 0}
    assert per_hour == want
    assert got.select("session_id").distinct().count() == got.count()
