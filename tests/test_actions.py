import pytest
from pyspark.sql import functions as F

from clicklens.operators import actions as ops
from clicklens.plans import actions
from tests.oracle import check, duck


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.fixture(scope="module")
def odd_con(odd_root):
    return duck(odd_root)


def test_dedupe_visit_actions(spark, odd_root, odd_con):
    check(actions.dedupe_visit_actions(spark, odd_root), odd_con, actions.DEDUPE_VISIT_ACTIONS_SQL)


def test_repeats_divided_by_ranges(spark):
    rows = [(day, session, n % 40) for n in range(400) for day, session in
            (("2024-03-01", "long"), ("2024-03-01", None), (None, "long"), (f"2024-03-0{n % 9 + 1}", ""))]
    df = spark.createDataFrame(rows, "date string, session_id string, page_id long").repartition(5)
    got = ops.dedupe_rows(df, ranges=["date"]).withColumn("part", F.spark_partition_id()).collect()
    assert len(got) == len(set(rows)) and {r[:3] for r in got} == set(rows)
    days = [[r.date or "" for r in got if r.part == part] for part in sorted({r.part for r in got})]
    assert all(max(a) <= min(b) for a, b in zip(days, days[1:]))


def test_order_product_lines(spark, odd_root, odd_con):
    check(actions.order_product_lines(spark, odd_root), odd_con, actions.ORDER_PRODUCT_LINES_SQL,
          columns=["session_id", "action_time", "role", "position", "product_id"])


def test_paid_orders_reconcile(spark, odd_root, odd_con):
    check(actions.paid_orders_reconcile(spark, odd_root), odd_con, actions.PAID_ORDERS_RECONCILE_SQL)


def test_visit_time_columns(spark, root, con):
    check(actions.visit_time_columns(spark, root), con, actions.VISIT_TIME_COLUMNS_SQL)


def test_unpack_session_records(spark, root, con):
    check(actions.unpack_session_records(spark, root), con, actions.UNPACK_SESSION_RECORDS_SQL)


def test_hot_user_keys(spark, root, con):
    got = check(actions.hot_user_keys(spark, root), con, actions.HOT_USER_KEYS_SQL)
    assert len(got) >= 1


def test_user_action_counts_skewed(spark, odd_root, odd_con):
    check(actions.user_action_counts_skewed(spark, odd_root), odd_con, actions.USER_ACTION_COUNTS_SKEWED_SQL)


def test_actions_with_users_skewed(spark, root, con):
    check(actions.actions_with_users_skewed(spark, root), con, actions.ACTIONS_WITH_USERS_SKEWED_SQL)


def test_ingest_visit_actions(spark, odd_root, odd_con, scratch_dir):
    target, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    out = actions.ingest_visit_actions(spark, odd_root, target, quarantine)
    n_valid = out.count()
    again = actions.ingest_visit_actions(spark, odd_root, target, quarantine)
    assert again.count() == n_valid
    n_bad = spark.read.parquet(quarantine).count()
    distinct_raw = odd_con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)").fetchone()[0]
    assert n_valid + n_bad == distinct_raw
    assert again.where(F.col("action_ts").isNull()).count() == 0


def test_sessions_skew_split_join(spark, root, con):
    check(actions.sessions_skew_split_join(spark, root), con, actions.SESSIONS_SKEW_SPLIT_JOIN_SQL)


def test_user_page_totals_salted(spark, odd_root, odd_con):
    check(actions.user_page_totals_salted(spark, odd_root), odd_con, actions.USER_PAGE_TOTALS_SALTED_SQL)
