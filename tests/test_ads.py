import pytest

from clicklens.plans import ads
from tests.oracle import check, duck, spark_rows, sql_rows


@pytest.fixture(scope="module")
def con(odd_root):
    return duck(odd_root)


def test_stream_parse_ad_clicks(spark, odd_root, con):
    check(ads.stream_parse_ad_clicks(spark, odd_root), con, ads.STREAM_PARSE_AD_CLICKS_SQL,
          columns=["partition", "offset", "event_ts", "date", "province", "city", "user_id", "ad_id"])


def test_stream_ad_click_counts(spark, odd_root, con):
    check(ads.stream_ad_click_counts(spark, odd_root), con, ads.STREAM_AD_CLICK_COUNTS_SQL,
          columns=["date", "user_id", "ad_id", "click_count"])


def test_stream_restart_ad_counts(spark, odd_root, con):
    check(ads.stream_restart_ad_counts(spark, odd_root), con, ads.STREAM_AD_CLICK_COUNTS_SQL)


def test_stream_blacklist(spark, odd_root, con):
    check(ads.stream_blacklist(spark, odd_root), con, ads.STREAM_BLACKLIST_SQL)


def test_stream_filter_blacklisted_single_batch(spark, odd_root, con):
    # The whole table is one micro-batch, so nothing is blocked yet.
    check(ads.stream_filter_blacklisted(spark, odd_root), con, ads.STREAM_AD_CLICK_COUNTS_SQL)


def test_ad_clicks_excluding_blacklist(spark, odd_root, con):
    check(ads.ad_clicks_excluding_blacklist(spark, odd_root), con, ads.AD_CLICKS_EXCLUDING_BLACKLIST_SQL)


def test_ad_log_quality_counters(spark, odd_root, con):
    got = check(ads.ad_log_quality_counters(spark, odd_root), con, ads.AD_LOG_QUALITY_COUNTERS_SQL)
    rows, distinct, parsed, empty, malformed, late = got[0]
    assert parsed + empty + malformed == distinct <= rows


def test_ad_delivery_latency(spark, odd_root, con):
    check(ads.ad_delivery_latency(spark, odd_root), con, ads.AD_DELIVERY_LATENCY_SQL)


def test_top_users_per_ad(spark, odd_root, con):
    check(ads.top_users_per_ad(spark, odd_root), con, ads.TOP_USERS_PER_AD_SQL)


def test_ad_city_grid(spark, odd_root, con):
    check(ads.ad_city_grid(spark, odd_root), con, ads.AD_CITY_GRID_SQL)


def test_ad_daily_reach_approx(spark, odd_root, con):
    got = {(r[0], r[1]): r[2] for r in spark_rows(ads.ad_daily_reach_approx(spark, odd_root))}
    exact = {(r[0], r[1]): r[2] for r in sql_rows(con, ads.AD_DAILY_REACH_EXACT_SQL)}
    assert got.keys() == exact.keys()
    within5 = 0
    for k, n in exact.items():
        assert int(n * 0.9) <= got[k] <= -(-n * 11 // 10)
        within5 += abs(got[k] - n) <= 0.05 * n + 1
    assert within5 >= 0.95 * len(exact)


def test_bounded_dedupe_state_gives_the_same_counts(spark, odd_root, con):
    check(ads.stream_ad_click_counts(spark, odd_root, dedupe_delay="1 hour"), con, ads.STREAM_AD_CLICK_COUNTS_SQL)
