from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicklens.plans import traffic
from clicklens.sources.text import scan_text
from tests.oracle import assert_same_rows, check, duck, spark_rows

COLUMNS = ["file", "event_ts", "date", "phone", "station", "ip", "up_packets", "down_packets", "up_bytes", "down_bytes", "http_status"]


def test_ingest_of_the_traffic_files(spark, odd_root, scratch_dir):
    log = spark.read.parquet(f"{odd_root}/traffic_log.parquet")
    log.write.partitionBy("file").option("lineSep", "\n").text(f"{scratch_dir}/files")
    runs = []
    for _ in range(2):
        table = traffic.ingest_traffic(spark, f"{scratch_dir}/files", f"{scratch_dir}/table")
        runs.append(check(table, duck(odd_root), traffic.INGESTED_TRAFFIC_SQL, columns=COLUMNS))
    assert_same_rows(*runs)
    lines = log.select("file", F.explode(F.split("line", "\n")).alias("line"))
    rejected = traffic.rejected_traffic(spark, f"{scratch_dir}/table")
    assert rejected.count() + table.count() == lines.count()
    assert rejected.exceptAll(lines).count() == 0 < rejected.count()
    assert len(list(Path(scratch_dir, "table", "kind=valid").glob("date=*"))) > 1


@pytest.fixture()
def files(tmp_path):
    """Made-up traffic lines with every way to be wrong."""
    good = "1709337600123\t13812345678\tAA:BB\t1.2.3.4\t\t\t1\t2\t3\t4\t200"
    lines = [good, good + "\r", good.replace("200", "x"), good.replace("\t4\t", "\t4.0\t"), good.replace("200", "3000000000"),
             good.replace("1709337600123", "-99999999999999999"), "", "\t" * 12, good.replace("1.2.3.4\t", ""), good.replace("678", "6\r78"),
             good.replace("\t1\t2", "\thost\tnews\t1\t2"), good + "\r\r"]
    (tmp_path / "day1.txt").write_bytes("\n".join(lines).encode() + b"\n")
    (tmp_path / "day2.txt").write_bytes(good.encode())
    return str(tmp_path), lines


def test_lines_are_typed_or_set_aside_unchanged(spark, files, scratch_dir):
    folder, lines = files
    table = traffic.ingest_traffic(spark, folder, scratch_dir + "/t")
    got = sorted((r.file, r.phone, r.up_packets, r.http_status, str(r.date)) for r in table.collect())
    day = "2024-03-02"
    assert got == [("day1.txt", "138123456\r78", 1, 200, day)] + [("day1.txt", "13812345678", 1, 200, day)] * 3 + [("day2.txt", "13812345678", 1, 200, day)]
    assert {r[0] for r in table.select(F.unix_millis("event_ts")).collect()} == {1709337600123}
    rejected = traffic.rejected_traffic(spark, scratch_dir + "/t").collect()
    assert sorted(r.line for r in rejected) == sorted(lines[i] for i in (2, 3, 4, 5, 6, 7, 8, 11))


def test_a_folder_without_valid_lines_gives_an_empty_table(spark, tmp_path, scratch_dir):
    (tmp_path / "empty.txt").write_text("")
    assert traffic.ingest_traffic(spark, str(tmp_path), scratch_dir + "/t").count() == 0
    assert scan_text(spark, str(tmp_path)).count() == 0


def test_any_phone_keeps_its_totals(spark, tmp_path):
    # A made-up phone with a carriage return and a line feed in it.
    line = "1\t13\r8\n1\tAA:BB\t1.2.3.4\thost\tnews\t1\t2\t3\t4\t200"
    spark.createDataFrame([("f", line)] * 2, "file string, line string").write.parquet(str(tmp_path / "traffic_log.parquet"))
    got = traffic.traffic_totals_job(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("13\r8\n1", 6, 8, 14)]
    assert spark_rows(traffic.traffic_ranking(spark, str(tmp_path))) == [(1, "13\r8\n1", 6, 8, 14)]
