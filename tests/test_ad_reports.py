import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicklens.plans import ads
from clicklens.streaming import ad_clicks as stream
from clicklens.streaming import ad_reports as reports
from clicklens.streaming.keyed_log import KeyedLog
from tests.oracle import check, duck, spark_rows, assert_same_rows
from tests.test_streaming import MIDNIGHT_MS, _write_slices

MINUTE = 60_000


def test_trend_of_the_whole_feed(spark, odd_root):
    got = check(ads.stream_ad_click_trend(spark, odd_root), duck(odd_root), ads.STREAM_AD_CLICK_TREND_SQL,
                columns=["ad_id", "minute", "click_count", "hour_count"])
    assert all(hour >= clicks for _, _, clicks, hour in got)


def test_tops_of_the_whole_feed(spark, odd_root):
    check(ads.ad_region_realtime_job(spark, odd_root), duck(odd_root), ads.AD_REGION_REALTIME_JOB_SQL,
          columns=["date", "province", "ad_id", "click_count", "rank"])


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Made-up clicks in three files: gaps of exactly 59 and 60 minutes, days
    that change, records delivered twice and clicks that come two files late."""
    clicks = [(0, "Hebei", "A", 5, 0), (1, "Hebei", "B", 5, 59), (2, "Hebei", "B", 6, 59), (3, "Hebei", "B", 5, 60),
              (4, "Henan", "A", 7, 61), (5, "Hebei", "A", 6, 61), (6, "Hebei", "A", 8, 61), (7, "Hebei", "C", 9, 62),
              (8, "Hebei", "A", 6, 30), (9, "Henan", "A", 7, -3), (10, "Hebei", "A", 9, -1440), (11, "Hebei", "C", 9, 62)]
    rows = [("ad_clicks", 0, offset, dt.datetime(2024, 3, 2), None, f"{MIDNIGHT_MS + at * MINUTE + 999} {province} {city} 1 {ad}")
            for offset, province, city, ad, at in clicks]
    folder = str(tmp_path_factory.mktemp("clicks"))
    _write_slices(spark, folder, [rows[:4], rows[2:8], rows[8:] + rows[:1]])
    return folder, clicks


def test_trend_counts_gaps_and_late_clicks(spark, feed):
    folder, clicks = feed
    minutes = Counter((ad, at) for _, _, _, ad, at in clicks)
    want = {(ad, MIDNIGHT_MS // 1000 + at * 60, n, sum(c for (a, m), c in minutes.items() if a == ad and at - 60 < m <= at))
            for (ad, at), n in minutes.items()}
    got = ads.stream_ad_click_trend(spark, "", feed_dir=folder)
    assert {tuple(r) for r in got.withColumn("minute", F.unix_seconds("minute")).collect()} == want


def test_tops_follow_late_clicks_and_ignore_replays(spark, feed, tmp_path):
    folder, clicks = feed
    counts = defaultdict(Counter)
    for _, province, _, ad, at in clicks:
        counts[at // 1440, province][ad] += 1
    want = sorted((day, province, ad, n, rank) for (day, province), found in counts.items()
                  for rank, (ad, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:3], 1))
    day = F.datediff("date", F.lit("2024-03-02")).alias("day")
    first = ads.ad_region_realtime_job(spark, "", feed_dir=folder, run_dir=str(tmp_path))
    read = lambda: sorted(tuple(r) for r in first.select(day, "province", "ad_id", "click_count", "rank").collect())
    assert read() == want
    # The counts per city add up to the ranked ones.
    cities = reports.region_log(str(tmp_path / "state")).current(spark)
    assert cities.agg(F.sum("click_count")).first()[0] == len(clicks)
    # The last batch again: its commit is forgotten, as after a lost driver.
    last = max((tmp_path / "_checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    assert last.name == "2"
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    assert sorted(tuple(r) for r in ads.ad_region_realtime_job(spark, "", feed_dir=folder, run_dir=str(tmp_path)).select(
        day, "province", "ad_id", "click_count", "rank").collect()) == want


def test_a_log_with_snapshots_equals_one_without(spark, tmp_path):
    schema = "date date, ad bigint, n bigint"
    days = [dt.date(2024, 3, 31), dt.date(2024, 4, 1)]
    logs = [KeyedLog(str(tmp_path / name), schema, ["date", "ad"]) for name in ("plain", "compact")]
    for log, every in zip(logs, (0, 2)):
        assert log.current(spark).collect() == []
        for batch in range(5):
            changes = [(days[(batch + ad) % 2], ad, 10 * batch + ad) for ad in range(batch % 3)]
            log.write(spark.createDataFrame(changes, schema), batch, every)
    for batch in (None, 0, 1, 2, 3, 4):
        assert_same_rows(spark_rows(logs[0].current(spark, batch)), spark_rows(logs[1].current(spark, batch)))
    april = {r.ad for r in logs[1].current(spark, months=["2024-04"]).collect()}
    assert april == {r.ad for r in logs[0].current(spark).where("date = '2024-04-01'").collect()} != set()


def test_a_value_that_ends_in_a_line_feed_is_set_aside(spark, tmp_path):
    # Made-up records.
    values = [f"{MIDNIGHT_MS} P C 7 9", f"{MIDNIGHT_MS} P C 7 9\n", f"{MIDNIGHT_MS} P C 7 9 \n", f"{MIDNIGHT_MS}\n P C 7 9"]
    rows = [("ad_clicks", 0, i, dt.datetime(2024, 3, 2), None, v) for i, v in enumerate(values)]
    _write_slices(spark, str(tmp_path / "feed"), [rows])
    stream.start_parse(stream.read_feed(spark, str(tmp_path / "feed")), str(tmp_path / "good"), str(tmp_path / "bad"),
                       str(tmp_path / "ck")).awaitTermination()
    assert [r.offset for r in spark.read.parquet(str(tmp_path / "good")).collect()] == [0]
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == sorted(values[1:])
