import contextlib
import io
import random
import re

import pytest

from clicklens.operators import activity, words
from clicklens.operators.pages import page_moves
from clicklens.plans import actions
from clicklens.sources.sequence import read_sequence, write_sequence
from clicklens.sources.sinks import sink_bucketed
from tests.oracle import assert_same_rows, check, duck, spark_rows


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_user_activity_join_job(spark, odd_root):
    outer = check(actions.user_activity_join_job(spark, odd_root), duck(odd_root), actions.USER_ACTIVITY_JOIN_JOB_SQL,
                  columns=["user_id", "date", "actions", "sessions", "ad_clicks", "ads"])
    inner = spark_rows(actions.user_activity_join_job(spark, odd_root, how="inner"))
    assert_same_rows(inner, [r for r in outer if None not in r])
    assert 0 < len(inner) < len(outer)


def test_tables_with_one_layout_join_without_a_shuffle(spark):
    sessions = spark.createDataFrame([(i % 9, f"2024-03-0{1 + i % 3}", f"s{i % 20}") for i in range(300)] + [(1, "2024-3-1", "x"), (1, "2024-03-01\n", "x")],
                                     "user_id long, date string, session_id string")
    clicks = spark.createDataFrame([(i % 7, i % 4) for i in range(100)], "user_id long, ad_id long").selectExpr(
        "user_id", "date'2024-03-02' as date", "ad_id")
    plain = [activity.session_days(sessions), activity.ad_days(clicks)]
    stored = [sink_bucketed(df, activity.USER_DAY, f"layout-{i}", 4) for i, df in enumerate(plain)]
    for how in ("outer", "inner"):
        joined = activity.user_activity(*stored, how)
        assert "Exchange" not in plan_of(joined)
        assert_same_rows(spark_rows(joined), spark_rows(activity.user_activity(*plain, how)))


def test_search_equals_a_scan_of_the_texts(spark):
    draw = random.Random(5)
    texts = {i: " ".join(draw.choices(["the", "The", "a", "b", "rare", "x,"], [50, 5, 20, 20, 1, 5], k=draw.randrange(12))) for i in range(300)}
    texts[300], texts[301] = None, texts[0]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    queries = [["the"], ["rare", "the"], ["the", "rare", "the"], [], ["missing", "the"], ["a", "b", "x,"], ["The"]]
    want = set()
    for i, query in enumerate(queries, 1):
        for doc, t in texts.items():
            held = [w for w in re.split("[ \t\n]+", t or "") if w in query]
            if query and set(held) == set(query):
                want.add((i, doc, len(held)))
    for block in (65536, 40):
        index = words.word_index(docs, block_documents=block)
        assert {tuple(r) for r in words.search_index(index, queries).collect()} == want
    assert index.where("word = 'the'").count() == 8
    assert words.search_index(index, []).count() == words.search_index(index, [[]]).count() == 0


def test_word_index_shuffles_texts_and_no_words(spark):
    docs = spark.createDataFrame([(i, f"a b{i} a") for i in range(100)], "doc_id long, text string")
    index = words.word_index(docs, block_documents=10)
    plan = plan_of(index.sortWithinPartitions("word", "block"))
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(block" in plan
    assert index.where("word = 'a'").selectExpr("sum(size(postings))").first()[0] == 100


def test_page_moves_shuffle_the_views_once(spark):
    # One made-up session holds most views, spread over days, with ties and gaps.
    draw = random.Random(2)
    views = [("hot" if draw.random() < 0.7 else f"s{draw.randrange(9)}", draw.randrange(5), 1709250000 + 900 * draw.randrange(400)) for _ in range(900)]
    df = spark.createDataFrame(views, "session_id string, page_id long, t long").selectExpr("session_id", "page_id", "timestamp_seconds(t) as ts")
    want = []
    for session in {v[0] for v in views}:
        pages = [p for _, p in sorted((t, p) for s, p, t in views if s == session)]
        want += list(zip(pages, pages[1:]))
    moves = page_moves(df)
    # The views by session and hour; the other two carry one row per session and hour.
    plan = plan_of(moves)
    assert plan.count("Exchange hashpartitioning") == 3 and plan.count("partial_min_by") == 1
    assert sorted(tuple(r) for r in moves.collect()) == sorted(want)


def test_sequence_values_have_one_type(spark, tmp_path):
    counts = spark.createDataFrame([("a", 1), ("b", 2 ** 31)], "word string, n long")
    with pytest.raises(Exception, match="does not fit an integer of 32 bits"):
        write_sequence(counts, "word", "n", str(tmp_path / "ints"))
    write_sequence(counts, "word", "n", str(tmp_path / "text"), as_text=True)
    assert sorted(tuple(r) for r in read_sequence(spark, str(tmp_path / "text")).collect()) == [("a", 1), ("b", 2 ** 31)]


def test_json_field_agrees_in_sql_and_columns(spark):
    from clicklens.functions.parsing import json_field
    from clicklens.functions.sql_helpers import register_sql_helpers
    # Made-up values, some of them malformed.
    values = ['{"s": 1}', "{'s': 0}", '{"s": 1} x', '{"s": "q"}', "", None, '{"s": 1}, {"s": 2}', "{", '{"t": 1}', '{"s": {"a": [1]}}']
    register_sql_helpers(spark)
    spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").createOrReplaceTempView("made_up_json")
    table = spark.table("made_up_json")
    got = spark.sql("SELECT i, json_field(v, 's') AS f FROM made_up_json")
    assert_same_rows(spark_rows(got), spark_rows(table.select("i", json_field("v", "s").alias("f"))))
    assert [r.f for r in got.orderBy("i").collect()] == ["1", None, None, "q", None, None, None, None, None, '{"a":[1]}']
