"""One bad value among good ones never ends a job or changes the others.
All values here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from clicklens.functions.cleansing import typed
from clicklens.functions.parsing import action_ts, json_field
from clicklens.functions.text import with_decoded_entities
from clicklens.operators import ads, forum, traffic
from clicklens.operators.actions import set_packed_field
from clicklens.plans import actions, cells
from clicklens.plans import traffic as traffic_plans
from tests.oracle import check, duck


def column(spark, values, make):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.select(make(F.col("v")).alias("x"), "i").orderBy("i").select("x").collect()]


def test_click_times_out_of_range_are_malformed(spark):
    values = ["1709280000000000000 P C 1 2", "1709280000000 P C 1 2", "-99999999999999999 P C 1 2"]
    assert column(spark, values, lambda v: ads.parsed_click(v)["epoch_ms"]) == [None, 1709280000000, None]


def test_half_an_emoji_stays_as_written(spark):
    df = spark.createDataFrame([("&#55357; &amp; &#xDC00;",), ("&eacute;",), (None,)], "t string")
    assert {r.t for r in with_decoded_entities(df, "t").collect()} == {"&#55357; & &#xDC00;", "\u00e9", None}


def test_forum_lines_hold_one_element(spark):
    lines = ['<row Id="1" Text="a\u2028b\u0085c"/>', '<row Id="2"/><row Id="3"/>', '<row Id="4" Text="x > y"/>']
    df = spark.createDataFrame([("f", line) for line in lines], "file string, line string")
    rows, skipped = forum.scan_forum_rows(df)
    assert {r.id for r in rows.collect()} == {1, 4} and skipped.count() == 1


def test_one_carriage_return_is_dropped(spark):
    assert column(spark, ["a\tb\r\r", "a\r"], lambda v: F.element_at(traffic._fields("v"), -1)) == ["b\r", "a"]


def test_phone_with_quotes_survives_the_text_file(spark, scratch_dir):
    line = "\t".join(["1", '"139', "m", "ip", "h", "c", "1", "2", "3", "4", "200"])
    log = spark.createDataFrame([("f", line), ("f", line.replace('"139', "138"))], "file string, line string")
    log.write.parquet(f"{scratch_dir}/traffic_log.parquet")
    assert {tuple(r) for r in traffic_plans.traffic_totals_job(spark, scratch_dir).collect()} == {
        ('"139', 3, 4, 7), ("138", 3, 4, 7)}


def test_malformed_json_gives_no_field(spark):
    values = [json.dumps({"s": 1}), "{'s': 1}", '{"s": 1} x', '{"s": 1}, {"s": 2}', '{"s": "q", "o": [1]}', "", None]
    assert column(spark, values, lambda v: json_field(v, "s")) == ["1", None, None, None, "q", None, None]


def test_hours_have_one_or_two_digits(spark):
    got = column(spark, ["2024-03-05 007:01:02", "2024-03-05 7:01:02", "2024-03-05 17:01:02"], action_ts)
    assert [t and t.hour for t in got] == [None, 7, 17]


def test_only_the_first_packed_value_changes(spark):
    assert column(spark, ["a=1|b=2|b=3", "a=1"], lambda v: set_packed_field(v, "b", F.lit(9))) == ["a=1|b=9|b=3", "a=1"]


def test_float_takes_finite_decimal_numbers_only(spark):
    values = ["NaN", "1d", "1e999", "-1.5e3", ".5", "7."]
    assert column(spark, values, lambda v: typed(v, "float")) == [None, None, None, -1500.0, 0.5, 7.0]


def test_salted_cell_files_are_sorted(spark, root, scratch_dir):
    out = cells.cells_salt_keys(spark, root, target=f"{scratch_dir}/salted")
    files = [r.f for r in out.select(F.input_file_name().alias("f")).distinct().collect()]
    assert len(files) >= 16
    for name in files:
        keys = [r.row_key for r in spark.read.parquet(name).select("row_key").collect()]
        assert keys == sorted(keys)


def test_each_source_keeps_its_quarantine(spark, odd_root, scratch_dir):
    kept = []
    for source in (odd_root, f"{odd_root}/.", odd_root):
        actions.ingest_visit_actions(spark, source, f"{scratch_dir}/t", f"{scratch_dir}/q")
        kept.append(spark.read.parquet(f"{scratch_dir}/q").count())
    assert 0 < kept[0] < kept[1] == kept[2]


@pytest.mark.parametrize("query, sql", [
    (cells.cells_versions_between, cells.CELLS_VERSIONS_BETWEEN_SQL),
    (cells.cells_filter_family, cells.CELLS_FILTER_FAMILY_SQL),
    (actions.daily_top_keywords, actions.DAILY_TOP_KEYWORDS_SQL),
    (actions.user_product_batches, actions.USER_PRODUCT_BATCHES_SQL)])
def test_queries_equal_their_sql(spark, odd_root, query, sql):
    check(query(spark, odd_root), duck(odd_root), sql)


def test_phone_call_bills(spark):
    rows = [("1_20240301120000", "talktime", 1, "5"), ("1_20240301120000", "talktime", 2, "7"),
            ("1_20240302120000", "price", 1, "1.5"), ("2_20240402120000", "area", 1, "x"), ("3", "price", 1, "2")]
    import tempfile
    folder = tempfile.mkdtemp(prefix="clicklens-case-")
    spark.createDataFrame([(k, "info", q, t, v) for k, q, t, v in rows],
                          "row_key string, family string, qualifier string, ts long, value string").write.parquet(
        f"{folder}/cells.parquet")
    assert {tuple(r) for r in cells.phone_call_bills(spark, folder).collect()} == {
        ("1", "202403", 2, 7, 1.5), ("2", "202404", 1, 0, 0.0)}
