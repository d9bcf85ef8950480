import contextlib
import hashlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from clicklens.operators import cells as ops
from clicklens.operators.cells import ValueCondition
from clicklens.operators.ranking import smallest_distinct
from clicklens.plans import cells
from tests.oracle import assert_same_rows, check, duck, spark_rows, sql_rows


@pytest.fixture(scope="module")
def con(odd_root):
    return duck(odd_root)


CELL = ["row_key", "family", "qualifier", "ts", "value"]


def test_sorted_cells_export(spark, odd_root, con, scratch_dir):
    target = f"{scratch_dir}/sorted"
    out = cells.sorted_cells_export(spark, odd_root, parts=4, target=target)
    got = spark_rows(out)
    want = sql_rows(con, cells.SORTED_CELLS_EXPORT_SQL)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    files = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    assert 1 <= len(files) <= 4
    ranges = []
    for f in files:
        keys = [r.row_key for r in spark.read.parquet(f"{target}/{f}").collect()]
        assert keys == sorted(keys, key=lambda k: k.encode())
        ranges.append((keys[0], keys[-1]))
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_cells_bulk_import_round_trip(spark, odd_root, con, scratch_dir):
    imported = cells.cells_bulk_import(spark, odd_root, target=f"{scratch_dir}/imp")
    check(imported, con, cells.CELLS_BULK_IMPORT_SQL, columns=CELL)
    back = (imported.groupBy("row_key").pivot("qualifier", cells.USER_FIELDS).agg(F.first("value"))
            .select(F.col("row_key").cast("long").alias("user_id"), "username", "name",
                    F.col("age").cast("int").alias("age"), "professional", "city", "sex"))
    assert_same_rows(spark_rows(back), sql_rows(con, "SELECT * FROM user_info"))


def test_cells_to_rows(spark, odd_root, con):
    check(cells.cells_to_rows(spark, odd_root), con, cells.CELLS_TO_ROWS_SQL)


def test_cells_latest(spark, odd_root, con):
    check(cells.cells_latest(spark, odd_root), con, cells.CELLS_LATEST_SQL)


def test_cells_upsert(spark, odd_root, con, scratch_dir):
    check(cells.cells_upsert(spark, odd_root, target=f"{scratch_dir}/up"), con, cells.CELLS_UPSERT_SQL)


def test_cells_get(spark, odd_root, con):
    check(cells.cells_get(spark, odd_root), con, cells.CELLS_GET_SQL)


def test_cells_scan(spark, odd_root, con):
    check(cells.cells_scan(spark, odd_root), con, cells.CELLS_SCAN_SQL)


def test_cells_filter_key(spark, odd_root, con):
    check(cells.cells_filter_key(spark, odd_root), con, cells.CELLS_FILTER_KEY_SQL)


def test_cells_filter_value(spark, odd_root, con):
    check(cells.cells_filter_value(spark, odd_root), con, cells.CELLS_FILTER_VALUE_SQL)


def test_cells_filter_column(spark, odd_root, con):
    check(cells.cells_filter_column(spark, odd_root), con, cells.CELLS_FILTER_COLUMN_SQL)


def test_cells_page(spark, odd_root, con):
    check(cells.cells_page(spark, odd_root), con, cells.CELLS_PAGE_SQL)


def test_cells_paging_visits_every_row_once(spark, odd_root):
    table = spark.read.parquet(f"{odd_root}/cells.parquet").where(F.col("row_key").startswith("1365"))
    seen, after = [], None
    while True:
        page = sorted({r.row_key for r in ops.cells_page(table, after, 7).collect()})
        if not page:
            break
        seen += page
        after = page[-1]
    assert seen == sorted({r.row_key for r in table.select("row_key").collect()})


def test_cells_delete(spark, odd_root, con, scratch_dir):
    check(cells.cells_delete(spark, odd_root, target=f"{scratch_dir}/del"), con, cells.CELLS_DELETE_SQL)


def test_cells_delete_newest_version_only(spark):
    rows = [("k1", "info", "mode", 1, "a"), ("k1", "info", "mode", 2, "b"), ("k1", "info", "mode", 2, "b"),
            ("k1", "info", "area", 3, "x"), ("k2", "info", "mode", 5, "c")]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, value string")
    left = ops.cells_delete(df, ["k1", "zz"], ("info", "mode")).collect()
    assert sorted(tuple(r) for r in left) == [("k1", "info", "area", 3, "x"), ("k1", "info", "mode", 1, "a"),
                                              ("k2", "info", "mode", 5, "c")]


def test_cells_filter_value_or_and_missing(spark):
    rows = [("a", "info", "mode", 1, "fwd"), ("a", "info", "mode", 2, "out"), ("a", "info", "area", 1, "x1"),
            ("b", "info", "area", 1, "y"), ("c", "info", "mode", 1, "fwd")]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, value string")
    conds = [ValueCondition("info", "mode", "equal", "fwd"), ValueCondition("info", "area", "regex", "^x")]

    def keys(**kw):
        return sorted({r.row_key for r in ops.rows_matching(df, conds, **kw).collect()})

    assert keys(mode="OR") == ["a", "b", "c"]
    assert keys(mode="AND") == ["c"]
    assert keys(mode="AND", keep_missing=False) == []
    assert keys(mode="OR", keep_missing=False) == ["a", "c"]


def test_cells_purge(spark, odd_root, con, scratch_dir):
    check(cells.cells_purge(spark, odd_root, target=f"{scratch_dir}/purge"), con, cells.CELLS_PURGE_SQL)


def test_cells_salt_keys(spark, odd_root, con, scratch_dir):
    target = f"{scratch_dir}/salt"
    out = cells.cells_salt_keys(spark, odd_root, target=target)
    check(out, con, cells.CELLS_SALT_KEYS_SQL)
    assert spark.range(1).select(ops.salted_key(F.lit("rowKey"))).first()[0] == "F3C433CD_rowKey"
    ranges = sorted(d for d in os.listdir(target) if d.startswith("key_range="))
    assert len(ranges) == 16


def test_cells_copy(spark, odd_root, con, scratch_dir):
    check(cells.cells_copy(spark, odd_root, target=f"{scratch_dir}/copy"), con, cells.CELLS_COPY_SQL)


def test_cells_count(spark, odd_root, con):
    got = check(cells.cells_count(spark, odd_root), con, cells.CELLS_COUNT_SQL)
    rows, columns, cells_, stored = got[0]
    assert rows <= columns <= cells_ <= stored


def test_cells_secondary_index(spark, odd_root, con, scratch_dir):
    index = cells.cells_secondary_index(spark, odd_root, target=f"{scratch_dir}/idx")
    check(index, con, cells.CELLS_SECONDARY_INDEX_SQL)
    table = spark.read.parquet(f"{odd_root}/cells.parquet")
    lo, hi = "138", "1385"
    via_index = {r.row_key for r in ops.lookup_index(index, table, lo, hi).collect()}
    newest = {}
    for r in table.where("family = 'info' and qualifier = 'phone' and row_key like '%\\_%'").collect():
        newest[r.row_key] = max(newest.get(r.row_key, (0, "")), (r.ts, r.value))
    scanned = {key for key, (_, phone) in newest.items() if lo <= phone + "_" + key.split("_", 1)[1] < hi}
    assert via_index == scanned and scanned


CELL_SCHEMA = "row_key string, family string, qualifier string, ts long, value string"


def test_cells_compare(spark, odd_root, con):
    check(cells.cells_compare(spark, odd_root), con, cells.CELLS_COMPARE_SQL,
          columns=["row_key", "family", "qualifier", "ts", "status", "left_value", "right_value"])
    assert cells.cells_compare(spark, odd_root, "cells", "cells").count() == 0
    there, back = (cells.cells_compare(spark, odd_root, *pair) for pair in (("cells", "cell_puts"), ("cell_puts", "cells")))
    swap = {"only_left": "only_right", "only_right": "only_left", "differs": "differs"}
    assert {(*r[:4], swap[r.status], r.right_value, r.left_value) for r in there.collect()} == {tuple(r) for r in back.collect()}


def test_cells_compare_takes_values_exactly(spark):
    left = [("a", "f", "q", 1, "1"), ("a", "f", "q", 2, "x"), ("a", "f", "q", 2, "x"), ("b", "f", "q", 1, None), ("c", "f", "q", 1, None), ("d", "f", "q", 1, "")]
    right = [("a", "f", "q", 1, "1.0"), ("a", "f", "q", 2, "x"), ("b", "f", "q", 1, None), ("c", "f", "q", 1, ""), ("d", "f", "q", 1, " ")]
    got = ops.cells_compare(spark.createDataFrame(left, CELL_SCHEMA), spark.createDataFrame(right, CELL_SCHEMA))
    assert sorted((r.row_key, r.ts, r.status, r.left_value, r.right_value) for r in got.collect()) == [
        ("a", 1, "differs", "1", "1.0"), ("c", 1, "differs", None, ""), ("d", 1, "differs", "", " ")]


def test_cells_write_job(spark, odd_root, con, scratch_dir):
    run = lambda: check(cells.cells_write_job(spark, odd_root, target=f"{scratch_dir}/v2"), con, cells.CELLS_WRITE_JOB_SQL,
                        columns=["row_key", "index_key", "previous_key"])
    first = run()
    assert sorted(map(repr, first)) == sorted(map(repr, run()))
    table = spark.read.parquet(f"{scratch_dir}/v2/cells")
    check(table.select(*ops.CELL), con, cells.CELLS_UPSERT_SQL)
    # The same batch again changes neither the table nor the index.
    index = spark.read.parquet(f"{scratch_dir}/v2/index").drop("previous_key")
    again = cells.write_cells(table, index, spark.read.parquet(f"{odd_root}/cell_puts.parquet"), f"{scratch_dir}/v3")
    assert again.where("not index_key <=> previous_key").count() == 0
    assert sorted(r.index_key for r in again.collect()) == sorted(r.index_key for r in index.collect())
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch_dir}/v3/cells")), spark_rows(table))


def test_index_follows_only_newer_phones(spark):
    # Made-up call records; the index holds numbers written at time 5.
    stored = [(k, "info", "phone", 5, "138") for k in ("a_1", "b_2", "c_3")] + [("plain", "info", "phone", 5, "138")]
    puts = [("a_1", "info", "phone", 4, "old"), ("b_2", "info", "phone", 5, "same"), ("d_4", "info", "phone", 1, "new"),
            ("c_3", "info", "mode", 9, "x"), ("plain", "info", "phone", 9, "x"), ("d_4", "info", "phone", 1, "new")]
    index = ops.index_entries(spark.createDataFrame(stored, CELL_SCHEMA))
    got = ops.updated_index(index, spark.createDataFrame(puts, CELL_SCHEMA))
    assert sorted(tuple(r)[:3] for r in got.select("row_key", "index_key", F.coalesce("previous_key", F.lit("-"))).collect()) == [
        ("a_1", "138_1", "138_1"), ("b_2", "same_2", "138_2"), ("c_3", "138_3", "138_3"), ("d_4", "new_4", "-")]


def test_cells_salted_get(spark, odd_root, con, scratch_dir):
    check(cells.cells_salted_get(spark, odd_root), con, cells.CELLS_SALTED_GET_SQL,
          columns=["row_key", "salted_key", "family", "qualifier", "ts", "value"])
    table = cells.store_salted(spark.read.parquet(f"{odd_root}/cells.parquet"), f"{scratch_dir}/salted")
    keys = [r[0] for r in spark.read.parquet(f"{odd_root}/cells.parquet").select("row_key").distinct().orderBy("row_key").limit(2).collect()]
    found = cells.cells_salted_get(spark, odd_root, [*keys, keys[0], "missing", "138"], table)
    assert_same_rows(spark_rows(found.drop("salted_key")), spark_rows(cells.cells_get(spark, odd_root, keys)))
    # Of the sixteen folders, only those that can hold a key are read.
    ranges = {int(hashlib.md5(k.encode()).hexdigest()[0], 16) for k in (*keys, "missing", "138")}
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain()
    read = re.search(r"PartitionFilters: \[key_range#\d+ IN \(([\d,]+)\)", plan.getvalue())[1]
    assert {int(n) for n in read.split(",")} == ranges
    assert cells.cells_salted_get(spark, odd_root, [], table).count() == 0


def test_phone_traffic_calls_outer(spark, odd_root, con):
    check(cells.phone_traffic_calls_outer(spark, odd_root), con, cells.PHONE_TRAFFIC_CALLS_OUTER_SQL)


def test_paging_with_one_very_wide_row(spark):
    rows = [("a", "info", f"q{i}", 1, "v") for i in range(300)] + [(k, "info", "q", 1, "v") for k in "bcdef"]
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, value string")
    assert [r.row_key for r in smallest_distinct(df, "row_key", 3).collect()] == ["a", "b", "c"]
    assert sorted({r.row_key for r in ops.cells_page(df, "a", 2).collect()}) == ["b", "c"]
