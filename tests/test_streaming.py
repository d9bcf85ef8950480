import datetime as dt
import time

from pyspark.sql import functions as F

from clicklens.operators import ads, cells
from clicklens.operators.words import word_count
from clicklens.plans import ads as ad_plans
from clicklens.plans import streams
from clicklens.sources import tables
from clicklens.streaming import ad_clicks as stream
from clicklens.streaming.text_lines import start_batch_word_counts, stream_lines
from tests.oracle import assert_same_rows, spark_rows

FEED = "topic string, partition int, offset bigint, timestamp timestamp_ntz, key string, value string"
MIDNIGHT_MS = 1709337600000  # 2024-03-02 00:00:00 UTC


def _write_slices(spark, folder, slices):
    # One file per slice, written in order so the stream reads them in order.
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{folder}/slice={i:02d}")
        time.sleep(0.05)


def _click(offset, user, ad, ms, partition=0):
    broker = dt.datetime(2024, 3, 2, 12, 0, 0)
    return ("ad_clicks", partition, offset, broker, str(user), f"{ms} Prov City {user} {ad}")


def test_stream_word_count_per_batch(spark, odd_root, tmp_path):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    docs.orderBy("doc_id").limit(3).write.parquet(str(tmp_path / "a"))
    docs.orderBy("doc_id").offset(3).limit(2).write.parquet(str(tmp_path / "b"))
    out = streams.stream_word_count(spark, "", feed_dir=str(tmp_path / "*"))
    per_batch = out.groupBy("batch_id").agg(F.sum("n")).collect()
    assert len(per_batch) == 2
    total = out.groupBy("word").agg(F.sum("n").alias("n"))
    want = word_count(docs.orderBy("doc_id").limit(5))
    assert_same_rows(spark_rows(total), spark_rows(want))


def test_stream_word_count_of_a_folder_of_files(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b{i}\nc a") for i in range(30)], "doc_id long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    for size, batches in ((1 << 30, 1), (1, 3)):
        monkeypatch.setattr(tables, "STREAM_BATCH_BYTES", size)
        out = streams.stream_word_count(spark, str(tmp_path))
        assert out.select("batch_id").distinct().count() == batches
        assert_same_rows(spark_rows(out.groupBy("word").agg(F.sum("n").alias("n"))), spark_rows(word_count(docs)))


def test_text_line_stream(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.txt").write_text("a b  a\n\tc\n")
    lines = stream_lines(spark, "text", path=str(tmp_path / "in"))
    start_batch_word_counts(lines, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = {r.word: r.n for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {"a": 2, "b": 1, "c": 1}


def test_threshold_edges_across_midnight(spark, tmp_path):
    # Made-up clicks: user 1 has 99 clicks on ad 5 before midnight and 2
    # after; user 2 has exactly 100 on one day; user 3 has 101 split over
    # two files; offsets 0-1 of partition 1 are delivered twice.
    rows, off = [], 0
    for i in range(99):
        rows.append(_click(off, 1, 5, MIDNIGHT_MS - 1000 - i)); off += 1
    for i in range(2):
        rows.append(_click(off, 1, 5, MIDNIGHT_MS + i)); off += 1
    for i in range(100):
        rows.append(_click(off, 2, 5, MIDNIGHT_MS + 5000 + i)); off += 1
    first = [_click(off + i, 3, 6, MIDNIGHT_MS + i) for i in range(60)]
    second = [_click(off + 60 + i, 3, 6, MIDNIGHT_MS + 60 + i) for i in range(41)]
    dup = [_click(0, 4, 7, MIDNIGHT_MS, partition=1), _click(1, 4, 7, MIDNIGHT_MS, partition=1)]
    _write_slices(spark, str(tmp_path / "feed"), [rows + dup, first + dup, second])
    feed = stream.read_feed(spark, str(tmp_path / "feed"), max_files_per_trigger=1)
    stream.start_blacklist(feed, str(tmp_path / "bl"), str(tmp_path / "ck"), threshold=100).awaitTermination()
    assert sorted(r.user_id for r in stream.read_blacklist(spark, str(tmp_path / "bl")).collect()) == [2, 3]
    feed = stream.read_feed(spark, str(tmp_path / "feed"), max_files_per_trigger=1)
    stream.start_running_counts(feed, str(tmp_path / "c"), str(tmp_path / "ck2")).awaitTermination()
    got = {(str(r.date), r.user_id): r.click_count for r in stream.current_counts(spark, str(tmp_path / "c")).collect()}
    assert got == {("2024-03-01", 1): 99, ("2024-03-02", 1): 2, ("2024-03-02", 2): 100,
                   ("2024-03-02", 3): 101, ("2024-03-02", 4): 2}
    # With snapshots, the batches before the newest one aren't needed.
    feed = stream.read_feed(spark, str(tmp_path / "feed"), max_files_per_trigger=1)
    stream.start_running_counts(feed, str(tmp_path / "s"), str(tmp_path / "ck3"), compact_every=2).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "s-snapshots")).select("upto").distinct().collect() == [(1,)]
    assert_same_rows(spark_rows(stream.current_counts(spark, str(tmp_path / "s"))),
                     spark_rows(stream.current_counts(spark, str(tmp_path / "c"))))


def test_feed_stored_as_a_folder_of_files(spark, tmp_path):
    # Made-up clicks; user 2 clicks ad 5 a hundred times.
    rows = [_click(i, 1 + (i >= 20), 5, MIDNIGHT_MS + i) for i in range(120)]
    spark.createDataFrame(rows, FEED).repartition(3).write.parquet(str(tmp_path / "ad_click_log.parquet"))
    parsed = ad_plans.stream_parse_ad_clicks(spark, str(tmp_path)).select("offset", "user_id").collect()
    assert sorted(map(tuple, parsed)) == [(i, 1 + (i >= 20)) for i in range(120)]
    counts = ad_plans.stream_ad_click_counts(spark, str(tmp_path)).select("user_id", "click_count").collect()
    assert sorted(map(tuple, counts)) == [(1, 20), (2, 100)]
    assert ad_plans.stream_blacklist(spark, str(tmp_path)).collect() == [(2,)]


def test_parse_rules(spark):
    values = ["1709337600000 P C 7 9", "1709337600000 P C 7 9 ", "1709337600000 P  C 7 9", "1709337600000 P C x 9",
              "1709337600 P C 7 9", "", None, "1709337600000 P C 7"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [(r.status, r.u) for r in ads.with_parsed(df).select("status", F.col("_p.user_id").alias("u")).collect()]
    assert got == [("parsed", 7), ("parsed", 7), ("malformed", None), ("malformed", None), ("parsed", 7),
                   ("empty", None), ("empty", None), ("malformed", None)]


def test_cell_edges(spark):
    rows = [("138", "info", "a", 1, "x"), ("1380", "info", "a", 1, "y"), ("139", "info", "a", 1, "z"),
            ("1389", "info", "a", 5, "p"), ("1389", "info", "a", 5, "p"), ("1389", "ext", "b", 9, "q")]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, value string")
    scanned = sorted(r.row_key for r in cells.cells_scan(df, "138", "139").collect())
    assert scanned == ["138", "1380", "1389", "1389"]
    purged = sorted({r.row_key for r in cells.cells_purge(df, 5, 9).collect()})
    assert purged == ["138", "1380", "139"]
    assert cells.cells_latest(df, versions=3).where("row_key = '1389'").count() == 2
    assert cells.cells_filter_key(df, "contains_ci", "38").count() == 4
    assert cells.cells_filter_key(df, "less_equal", "138").count() == 1


def test_watermark_drops_records_behind_it(spark, tmp_path):
    # Made-up clicks: two files on 2024-03-10, then a file holding a click
    # from 2024-03-01 (nine days late) and one more on 2024-03-10. Records
    # are checked against the watermark of the batch before, so the late
    # click comes in the third file.
    day10 = MIDNIGHT_MS + 8 * 86_400_000
    slices = [[_click(i, 1, 5, day10 + i) for i in range(3)], [_click(5, 1, 5, day10 + 40)],
              [_click(10, 1, 5, MIDNIGHT_MS - 86_400_000), _click(11, 1, 5, day10 + 50)]]
    _write_slices(spark, str(tmp_path / "feed"), slices)
    counts = {}
    for wm in (None, "2 days"):
        feed = stream.read_feed(spark, str(tmp_path / "feed"), max_files_per_trigger=1)
        run = tmp_path / f"run-{wm is None}"
        stream.start_running_counts(feed, str(run / "c"), str(run / "ck"), watermark=wm).awaitTermination()
        counts[wm] = {str(r.date): r.click_count for r in stream.current_counts(spark, str(run / "c")).collect()}
    assert counts[None] == {"2024-03-01": 1, "2024-03-10": 5}
    assert counts["2 days"] == {"2024-03-10": 5}
