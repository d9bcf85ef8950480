import os

import pytest
from pyspark.sql import functions as F

from clicklens.functions.text import decode_html4
from clicklens.operators import forum
from clicklens.plans import traffic
from tests.oracle import assert_same_rows, check, duck, spark_rows, sql_rows


@pytest.fixture(scope="module")
def con(odd_root):
    return duck(odd_root)


def test_scan_forum_rows_skips_bad_lines(spark):
    # Made-up forum lines for the test: good rows, a truncated row, markup
    # lines, an undefined entity and a control character.
    lines = [("comments-1.xml", '  <row Id="1" PostId="7" Score="-2" Text="a &amp;lt;b&gt; it&apos;s" '
                                'CreationDate="2014-05-06T07:08:09.123" UserId="3" />'),
             ("comments-1.xml", '  <row Id="2" PostId="7" Score="x" Text="trunc'),
             ("comments-1.xml", '<comments>'),
             ("users-1.xml", '<row Id="5" Reputation="10" DisplayName="n" AboutMe="&QUOT;x" />'),
             ("users-1.xml", '<row Id="6" Reputation="10" DisplayName="\x01n" />'),
             ("users-1.xml", '<row Id="8" Reputation="12" LastAccessDate="2012-01-02T03:04:05.006" />')]
    df = spark.createDataFrame(lines, "file string, line string")
    rows, skipped = forum.scan_forum_rows(df)
    got = sorted(rows.collect(), key=lambda r: r.id)
    assert [r.id for r in got] == [1, 8]
    assert got[0].text == "a &lt;b> it's" and got[0].score == -2 and got[0].post_id == 7
    assert str(got[0].creation_date) == "2014-05-06 07:08:09.123000"
    assert skipped.count() == 4
    years = forum.users_by_access_year(df, 2013).collect()
    assert [(r.id, r.bucket) for r in years] == [(8, -1)]


def test_markup_word_count(spark):
    # Made-up comment lines: doubly escaped markup, an unknown entity and a
    # numeric entity for a letter.
    lines = [("c.xml", '<row Id="1" Text="Don&#39;t &amp;lt;p&amp;gt;STOP &foo; &#97;b" />'),
             ("c.xml", '<row Id="2" Score="1" />')]
    df = spark.createDataFrame(lines, "file string, line string")
    got = {r.word: r.n for r in forum.markup_word_count(df).collect()}
    assert got == {"dont": 1, "lt": 1, "p": 1, "gt": 1, "stop": 1, "foo": 1, "ab": 1}
    assert decode_html4("&amp;lt; &apos; &eacute; &#x41;") == "&lt; &apos; é A"


def test_traffic_totals_job(spark, odd_root, con, scratch_dir):
    out = traffic.traffic_totals_job(spark, odd_root, f"{scratch_dir}/tt")
    check(out, con, traffic.TRAFFIC_TOTALS_JOB_SQL, columns=["phone", "up", "down", "total"])
    written = spark.read.text(f"{scratch_dir}/tt").collect()
    assert len(written) == out.count() and len(written[0].value.split("\t")) == 4


def test_traffic_ranking(spark, odd_root, con, scratch_dir):
    check(traffic.traffic_ranking(spark, odd_root, f"{scratch_dir}/tr"), con, traffic.TRAFFIC_RANKING_SQL,
          ordered=True)
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/tr").collect()]
    assert [int(x.split("\t")[0]) for x in lines] == list(range(1, len(lines) + 1))


def test_traffic_by_phone_prefix(spark, odd_root, con, scratch_dir):
    check(traffic.traffic_by_phone_prefix(spark, odd_root, f"{scratch_dir}/tp"), con,
          traffic.TRAFFIC_BY_PHONE_PREFIX_SQL)
    buckets = sorted(d for d in os.listdir(f"{scratch_dir}/tp") if d.startswith("bucket="))
    assert buckets and all(
        spark.read.parquet(f"{scratch_dir}/tp/{b}").where(
            F.substring("phone", 1, 3).isin("136", "137", "138", "139") if b == "bucket=4" else F.lit(False)
        ).count() == 0 for b in buckets)


def test_phone_region_traffic(spark, odd_root, con):
    check(traffic.phone_region_traffic(spark, odd_root), con, traffic.PHONE_REGION_TRAFFIC_SQL)


def test_traffic_secondary_sort(spark, odd_root, con):
    got = spark_rows(traffic.traffic_secondary_sort(spark, odd_root))
    want = sql_rows(con, traffic.TRAFFIC_SECONDARY_SORT_SQL)
    assert_same_rows(got, want, ordered=True)


def test_traffic_line_totals(spark, odd_root, con):
    check(traffic.traffic_line_totals(spark, odd_root), con, traffic.TRAFFIC_LINE_TOTALS_SQL)
