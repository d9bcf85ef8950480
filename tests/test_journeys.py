import pytest

from clicklens.operators import journeys as ops
from clicklens.operators import weblogs as log_ops
from clicklens.plans import journeys, weblogs
from clicklens.session import checkpointed
from tests.oracle import check, duck

QUERIES = [
    (journeys.product_funnel, journeys.PRODUCT_FUNNEL_SQL),
    (journeys.ad_attribution_job, journeys.AD_ATTRIBUTION_JOB_SQL),
    (journeys.products_ordered_together, journeys.PRODUCTS_ORDERED_TOGETHER_SQL),
    (weblogs.access_log_visits, weblogs.ACCESS_LOG_VISITS_SQL),
    (weblogs.access_log_report_job, weblogs.ACCESS_LOG_REPORT_JOB_SQL),
]


@pytest.mark.parametrize("query, sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_equals_sql(spark, root, odd_root, query, sql):
    for folder in (root, odd_root):
        check(query(spark, folder), duck(folder), sql)


# The rows below are made up for the tests.

def test_payments_go_to_the_last_click_within_the_limit(spark):
    hour = 3_600_000
    clicks = spark.createDataFrame([
        (1, 7, 10 * hour), (1, 5, 10 * hour), (1, 9, 11 * hour + 5),  # two ads in one millisecond
        (2, 4, 50 * hour), (3, -2, hour)], "user_id long, ad_id long, ms long")
    paid = spark.createDataFrame([
        ("same", 1, 10 * hour), ("later", 1, 11 * hour), ("new", 1, 11 * hour + 5),
        ("limit", 1, 35 * hour + 5), ("late", 1, 35 * hour + 6), ("before", 2, 50 * hour - 1),
        ("far", 3, 20 * hour), ("far", 3, 20 * hour), ("none", 4, hour)], "session_id string, user_id long, paid_ms long")
    got = sorted((r.session_id, r.ad_id) for r in ops.credited_payments(paid, clicks).collect())
    assert got == [("far", -2), ("far", -2), ("later", 5), ("limit", 9), ("new", 9), ("same", 5)]


def test_funnel_keeps_the_order_of_steps(spark):
    rows = [(1, "2024-03-01 9:00:00", 5, None, None), (1, "2024-03-01 9:00:00", None, "5, 5,x", "5"),
            (2, "2024-03-01 8:00:00", None, "5", None), (2, "2024-03-01 09:00:00", 5, None, "5"),
            (3, "2024-03-02 1:00:00", None, "5", "5"), (4, "soon", 6, None, None)]
    actions = spark.createDataFrame(rows * 2, "user_id long, action_time string, click_product_id long, "
                                              "order_product_ids string, pay_product_ids string")
    assert [tuple(r) for r in ops.product_funnel(actions).collect()] == [(5, 2, 1, 1)]


def test_products_ordered_with_repeats_and_without_a_session(spark):
    rows = [("s", "1,2,2"), ("s", "2, x"), ("t", "2,1,3"), (None, "1,2"), ("u", ""), ("v", "3"), ("w", None)]
    actions = spark.createDataFrame(rows * 2, "session_id string, order_product_ids string")
    lines = checkpointed(ops.basket_lines(actions))
    assert sorted(tuple(r) for r in ops.ordered_together(lines).collect()) == [
        (1, 2, 2, 3, 3, 6 / 9), (1, 3, 1, 3, 2, 3 / 6), (2, 3, 1, 3, 2, 3 / 6)]


def test_visits_end_after_a_long_pause(spark):
    times = ["20240301235000", "20240302001959", "20240302004959", "20240302012000", "20240302012000", "", None]
    log = spark.createDataFrame([("a", t) for t in times] + [("", times[0])], "remote_addr string, time_local string")
    assert sorted(tuple(r) for r in log_ops.visits(log).collect()) == [
        ("a", 1, "20240301235000", "20240302004959", 3599, 3), ("a", 2, "20240302012000", "20240302012000", 0, 2)]
