import os

from pyspark.sql import functions as F

from clicklens.functions.parsing import (chunks, date_hour_key, day_key_from_epoch_ms, half_up_ratio, id_list,
                                         on_day, same_members, seconds_between)
from clicklens.operators.relational import average_by_key, join_left_fill, join_parent_child, top_n_per_group
from clicklens.sources.sinks import sink_by_key, sink_text
from clicklens.sources.text import scan_delimited, scan_quoted, scan_text


def test_text_sources_and_sinks(spark, scratch_dir):
    df = spark.createDataFrame([("13612345678", 5, 7), ("18800000000", 1, None)], "phone string, up long, down long")
    path = sink_text(df, f"{scratch_dir}/tsv")
    lines = sorted(r.line for r in scan_text(spark, path).collect())
    assert lines == ["13612345678\t5\t7", "18800000000\t1\t"]
    assert {r.file for r in scan_text(spark, path).collect()} <= set(os.listdir(path))
    typed = scan_delimited(spark, path, "phone string, up long, down long", sep="\t")
    assert sorted(tuple(r) for r in typed.collect()) == [("13612345678", 5, 7), ("18800000000", 1, None)]
    sink_by_key(df, "phone", f"{scratch_dir}/by")
    assert sorted(os.listdir(f"{scratch_dir}/by"))[-2:] == ["phone=13612345678", "phone=18800000000"]


def test_scan_delimited_drops_short_rows_with_quoted_separators(spark, scratch_dir):
    # Made-up lines: a full row, a row short of one field whose quoted value
    # holds the separator, and a row with a number that can't be read.
    with open(f"{scratch_dir}/d.txt", "w") as f:
        f.write('1,"a,b",x\n2,"a,b"\nq,c,y\n')
    rows = scan_delimited(spark, f"{scratch_dir}/d.txt", "n long, s string, t string").collect()
    assert sorted((r.t, r.n, r.s) for r in rows) == [("x", 1, "a,b"), ("y", None, "c")]


def test_scan_quoted_rejects_wrong_field_counts(spark, scratch_dir):
    # Made-up quoted lines: an escaped quote, a short row and a long row.
    with open(f"{scratch_dir}/q.txt", "w") as f:
        f.write('"a","b \\"q\\" x","c"\n"a2","b2"\n"a3","b3","c3","d3"\n"a,4","y","c4"\n')
    good, bad = scan_quoted(spark, f"{scratch_dir}/q.txt", ["x", "y", "z"])
    assert sorted(tuple(r) for r in good.collect()) == [("a", 'b "q" x', "c"), ("a,4", "y", "c4")]
    assert bad.count() == 2


def test_list_helpers(spark):
    row = spark.range(1).select(
        chunks(F.array(*[F.lit(i) for i in range(5)]), 2).alias("c"),
        same_members(F.array(F.lit(1), F.lit(2)), F.array(F.lit(2), F.lit(1))).alias("s"),
        same_members(F.array(F.lit(1)), F.lit(None).cast("array<int>")).alias("n"),
        id_list(F.lit(" 3,,x, 4,3,")).alias("ids"),
        half_up_ratio(F.lit(29), F.lit(200)).alias("r"), half_up_ratio(F.lit(1), F.lit(0)).alias("z")).first()
    assert row.c == [[0, 1], [2, 3], [4]] and row.s is True and row.n is False
    assert row.ids == [3, 4, 3] and row.r == 0.15 and row.z is None


def test_relational_helpers(spark):
    # Made-up worked examples: four score pairs; parents with a duplicate and
    # an orphan child.
    scores = spark.createDataFrame([("a", 98.0), ("a", 88.0), ("b", 75.0), ("b", 78.0), ("c", 90.0), ("c", 80.0),
                                    ("d", 91.0), ("d", 80.0)], "k string, v double")
    assert {r.k: r.avg for r in average_by_key(scores, "k", "v").collect()} == {"a": 93.0, "b": 76.5, "c": 85.0,
                                                                                  "d": 85.5}
    parents = spark.createDataFrame([("001", "x"), ("001", "y"), ("002", "z")], "id string, name string")
    children = spark.createDataFrame([("001", 1), ("001", 2), ("002", 3), ("009", 4)], "id string, order_id int")
    got = sorted(tuple(r) for r in join_parent_child(children, parents, "id", "name").collect())
    assert got == [("001", 1, "y"), ("001", 2, "y"), ("002", 3, "z"), ("009", 4, "")]
    keys = spark.createDataFrame([(1,), (2,)], "category_id long")
    clicks = spark.createDataFrame([(1, 5)], "category_id long, clicks long")
    orders = spark.createDataFrame([(2, 3)], "category_id long, orders long")
    assert sorted(tuple(r) for r in join_left_fill(keys, clicks, orders).collect()) == [(1, 5, 0), (2, 0, 3)]
    top = top_n_per_group(spark.createDataFrame([("g", 9.0), ("g", 100.0), ("g", 10.0), ("h", 1.0)],
                                                "g string, s double"), "g", "s", 2)
    assert sorted((r.g, r.s) for r in top.collect()) == [("g", 10.0), ("g", 100.0), ("h", 1.0)]


def test_time_helpers(spark):
    r = spark.range(1).select(
        day_key_from_epoch_ms(F.lit(1709337599999)).alias("d"),
        date_hour_key(F.to_timestamp(F.lit("2024-03-05 07:04:09"))).alias("h"),
        seconds_between(F.to_timestamp(F.lit("2024-03-05 07:04:09")), F.to_timestamp(F.lit("2024-03-05 07:00:00"))).alias("s"),
        on_day(F.to_timestamp(F.lit("2024-03-04 23:59:59")), F.to_timestamp(F.lit("2024-03-05 01:00:00")), 1).alias("y"),
        on_day(F.to_timestamp(F.lit("2024-03-04 23:59:59")), F.to_timestamp(F.lit("2024-03-05 01:00:00"))).alias("t")).first()
    assert tuple(r) == ("20240301", "2024-03-05_07", 249, True, False)
