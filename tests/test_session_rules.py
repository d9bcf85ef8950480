"""Hand-made cases for the session rules: bucket edges, exact half-up
ratios, distinct sets, unknown users, optional conditions, sampling quotas
and page-flow edge cases."""

import datetime as dt
import hashlib


from clicklens.operators import pages, sessions
from clicklens.plans.tasks import expand_task_params

ACTION_SCHEMA = ("date string, user_id long, session_id string, page_id long, action_time string, "
                 "search_keyword string, click_category_id long, click_product_id long, order_category_ids string, "
                 "order_product_ids string, pay_category_ids string, pay_product_ids string, city_id string")


def action(session, user, time, page=1, keyword=None, click=None, orders=None, pays=None, date=None):
    return (date or time[:10], user, session, page, time, keyword, click, None, orders, None, pays, None, "1")


def at(seconds):
    t = dt.datetime(2024, 3, 5, 7, 0, 0) + dt.timedelta(seconds=seconds)
    return f"{t:%Y-%m-%d} {t.hour}:{t:%M:%S}"


def test_profile_sets_and_lengths(spark):
    rows = [action("s1", 5, at(0), keyword=" Mall", click=12), action("s1", 4, at(0), keyword="mall", click=1),
            action("s1", 5, at(31), keyword="", click=12), action("s1", 5, at(31), keyword=None, click=None),
            action("s2", 6, "2024-03-05 25:00:00", click=3)]
    df = spark.createDataFrame(rows, ACTION_SCHEMA)
    got = {r.session_id: r for r in sessions.session_aggregate(df).collect()}
    s1 = got["s1"]
    assert (s1.user_id, s1.search_keywords, s1.click_category_ids) == (4, [" Mall", "mall"], [1, 12])
    assert (s1.visit_length, s1.step_length) == (31, 4)
    assert "s2" not in got


def test_length_buckets_and_half_up(spark):
    durations = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    rows = [(f"s{i}", d, 1) for i, d in enumerate(durations)]
    df = spark.createDataFrame(rows, "session_id string, visit_length long, step_length long")
    r = sessions.session_length_stats(df).first().asDict()
    n = len(durations)
    assert r["session_count"] == n
    assert r["visit_length_1s_3s"] == round(2 / n + 1e-9, 2)
    assert r["visit_length_30m"] == round(1 / n + 1e-9, 2)
    assert r["step_length_1_3"] == 1.0
    steps = spark.createDataFrame([(f"s{i}", 0, 1 if i < 29 else 100) for i in range(200)],
                                  "session_id string, visit_length long, step_length long")
    r = sessions.session_length_stats(steps).first()
    assert r.step_length_1_3 == 0.15 and r.step_length_60 == 0.86 and r.visit_length_1s_3s == 0.0
    empty = sessions.session_length_stats(steps.where("false")).first()
    assert empty.session_count == 0 and empty.visit_length_1s_3s is None


def test_category_counts_each_list_element(spark):
    rows = [action("s1", 1, at(0), click=12), action("s1", 1, at(1), orders="12, 1,1,", pays="x,3"),
            action("s2", 1, at(2), pays="7")]
    df = spark.createDataFrame(rows, ACTION_SCHEMA)
    got = {r.category_id: (r.click_count, r.order_count, r.pay_count)
           for r in sessions.category_counts(df).collect()}
    assert got == {12: (1, 1, 0), 1: (0, 2, 0), 3: (0, 0, 1), 7: (0, 0, 1)}


def test_filter_conditions(spark):
    sess = spark.createDataFrame(
        [("a", 20, "doctor", "X", "female", ["hotpot"], [1]), ("b", None, "doctor", "X", "female", [], [2]),
         ("c", 30, None, "Y", "male", ["mall"], [])],
        "session_id string, age int, professional string, city string, sex string, "
        "search_keywords array<string>, click_category_ids array<bigint>")

    def keys(**kw):
        return sorted(r.session_id for r in sessions.filter_sessions(sess, **kw).collect())

    assert keys() == ["a", "b", "c"]
    assert keys(start_age=10) == ["a", "b", "c"]
    assert keys(start_age=10, end_age=25) == ["a"]
    assert keys(professionals=["doctor"]) == ["a", "b"]
    assert keys(keywords=["mall", "x"]) == ["c"]
    assert keys(category_ids=[2]) == ["b"]
    assert keys(sex="female", cities=["X"]) == ["a", "b"]


def test_task_params_first_element_and_bad_json(spark):
    tasks = spark.createDataFrame(
        [(1, "page", '{"startDate": ["2024-03-01", "x"], "targe_page_flow": ["1,2,x"], "sex": [""]}'),
         (2, "session", '{"startDate": ["2024-0'), (3, "session", None), (4, "session", '{"cities": []}')],
        "task_id int, task_type string, task_param string")
    got = {r.task_id: r for r in expand_task_params(tasks).collect()}
    assert got[1].start_date == dt.date(2024, 3, 1) and got[1].page_flow == [1, 2, None] and got[1].sex is None
    assert got[2].start_date is None and got[3].cities is None and got[4].cities is None


def test_sample_quotas(spark):
    base = dt.datetime(2024, 3, 5, 7)
    rows = [(f"a{i}", base, [], []) for i in range(6)] + [(f"b{i}", base + dt.timedelta(hours=1), [], [])
                                                         for i in range(4)]
    rows += [(f"c{i}", base + dt.timedelta(days=1), [], []) for i in range(3)]
    df = spark.createDataFrame(rows, "session_id string, start_time timestamp, search_keywords array<string>, "
                                     "click_category_ids array<bigint>")
    got = sessions.sample_sessions(df, total=8, seed=1).collect()
    by = {}
    for r in got:
        by[r.session_id[0]] = by.get(r.session_id[0], 0) + 1
    # per_day = 4: day one 6*4 div 10 = 2 and 4*4 div 10 = 1; day two min(3, 3*4 div 3) = 3
    assert by == {"a": 2, "b": 1, "c": 3}
    again = sessions.sample_sessions(df, total=8, seed=1).collect()
    assert sorted(r.session_id for r in got) == sorted(r.session_id for r in again)
    assert sessions.sample_sessions(df.where("false"), total=8).count() == 0


def test_page_flow_edges(spark):
    rows = [action("s", 1, at(0), page=1), action("s", 1, at(0), page=2), action("s", 1, at(5), page=9),
            action("s", 1, at(6), page=3), action("t", 1, at(0), page=2), action("t", 1, at(1), page=3),
            action("t", 1, at(2), page=None)]
    df = spark.createDataFrame(rows, ACTION_SCHEMA)
    got = {(r.from_page, r.to_page): r.pv for r in pages.page_transitions(df, [1, 2, 3, 2, 3]).collect()}
    assert got == {(1, 2): 1, (2, 3): 1}
    conv = [(r.step, r.pv, r.rate) for r in pages.page_conversion(spark, df, [1, 2, 3, 4, 5]).orderBy("step").collect()]
    assert conv == [(1, 1, 1.0), (2, 1, 1.0), (3, 0, 0.0), (4, 0, None)]


def test_sample_takes_each_hours_share(spark):
    # Made-up sessions: two thirds of each day start in one hour.
    base = dt.datetime(2024, 3, 5, 7)
    rows = [(f"s{i:03d}", base + dt.timedelta(hours=int(i % 6 > 3), days=i % 2), [], []) for i in range(120)]
    df = spark.createDataFrame(rows, "session_id string, start_time timestamp, search_keywords array<string>, "
                                     "click_category_ids array<bigint>")
    got = {r.session_id for r in sessions.sample_sessions(df, total=30, seed=3).collect()}
    want, hours = set(), {}
    for session, start, *_ in rows:
        hours.setdefault(start, []).append(session)
    for start, members in hours.items():
        day = sum(len(m) for s, m in hours.items() if s.date() == start.date())
        members.sort(key=lambda s: hashlib.md5(f"3:{s}".encode()).hexdigest())
        want.update(members[:len(members) * 15 // day])
    assert got == want and len(got) > 20
