"""Versioned wide-column data as a long cell table.

A cell is ``(row_key, family, qualifier, ts, value)``; a row is every cell
sharing a row key, a column is ``family:qualifier`` and a version is one
``ts``. Reads, filters, merges and deletes are bulk DataFrame jobs; changes
return a new DataFrame. Row keys compare as UTF-8 bytes, which is Spark's
string order, so key ranges push down to the parquet scan.

Cells equal in (row_key, family, qualifier, ts) are exact copies, so
de-duplicating on those four columns equals full de-duplication. Every
grouping is combined map-side before its shuffle, and whole-row selections
semi- or anti-join the chosen row keys, so a row holding a large share of all
cells does not pin its work to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.ranking import smallest_distinct

COORDS = ["row_key", "family", "qualifier", "ts"]
CELL = ["row_key", "family", "qualifier", "ts", "value"]


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per (row_key, family, qualifier, ts)."""
    return cells.dropDuplicates(COORDS).select(*CELL)


def _keys_df(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cells.sparkSession.createDataFrame([(k,) for k in dict.fromkeys(keys)], "row_key string")


def where_keys(cells: DataFrame, keys: Sequence[str] | DataFrame, keep: bool = True) -> DataFrame:
    """Cells whose row key is (or, with ``keep=False``, is not) in ``keys``:
    a list of keys or a DataFrame with a ``row_key`` column. The size of the
    key table decides how the planner joins it."""
    table = keys.select("row_key") if isinstance(keys, DataFrame) else _keys_df(cells, keys)
    return cells.join(table, "row_key", "left_semi" if keep else "left_anti")


def cells_from_rows(rows: DataFrame, key: str, columns: Sequence[str], ts: int,
                    family: str = "info") -> DataFrame:
    """Unpivot wide rows into cells, one per non-null field, values as text."""
    stacked = rows.select(F.col(key).cast("string").alias("row_key"),
                          F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"),
                                                       F.col(c).cast("string").alias("value"))
                                              for c in columns])).alias("c"))
    return (stacked.where(F.col("c.value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "c.qualifier",
                    F.lit(int(ts)).cast("long").alias("ts"), "c.value"))


def newest_value(qualifier: str, family: str = "info") -> Column:
    """Aggregate: value of the newest cell of one column."""
    hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts")))


def _decimal(col: Column) -> Column:
    t = F.trim(col)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z"), t.try_cast("double"))


def _whole(col: Column, dtype: str) -> Column:
    t = F.trim(col)
    return F.when(t.rlike(r"^[+-]?\d+\z"), t.try_cast(dtype))


def cells_to_rows(cells: DataFrame, family: str = "info") -> DataFrame:
    """Newest ``family`` cells of each call record as one typed wide row."""
    info = cells.where(F.col("family") == family)
    wide = info.groupBy("row_key").agg(*[newest_value(q, family).alias(q) for q in
                                         ("area", "active", "phone", "talktime", "mode", "price")])
    return wide.select("row_key", "area", _whole(F.col("active"), "int").alias("active"), "phone",
                       _whole(F.col("talktime"), "bigint").alias("talktime"), "mode",
                       _decimal(F.col("price")).alias("price"))


def in_time_range(cells: DataFrame, min_ts: int | None = None, max_ts: int | None = None,
                  at_ts: int | None = None) -> DataFrame:
    """Cells with ``min_ts <= ts < max_ts`` (each bound optional), or ``ts == at_ts``."""
    if at_ts is not None:
        return cells.where(F.col("ts") == at_ts)
    if min_ts is not None:
        cells = cells.where(F.col("ts") >= min_ts)
    if max_ts is not None:
        cells = cells.where(F.col("ts") < max_ts)
    return cells


def cells_latest(cells: DataFrame, versions: int = 1, min_ts: int | None = None,
                 max_ts: int | None = None, at_ts: int | None = None) -> DataFrame:
    """The ``versions`` newest distinct versions of every cell in the time
    range. Copies collapse in a partial aggregation before the shuffle, and
    the ``row_number() <= versions`` filter keeps at most ``versions`` rows
    per column and partition before the window's shuffle."""
    c = distinct_cells(in_time_range(cells, min_ts, max_ts, at_ts))
    w = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.desc("ts"))
    return c.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= versions).select(*CELL)


def cells_upsert(cells: DataFrame, puts: DataFrame, max_versions: int = 3) -> DataFrame:
    """Merge writes into the table: per coordinate a put beats a stored cell
    (``min_by`` on the source, combined map-side, which also drops exact
    copies), then the ``max_versions`` newest versions of each column remain
    (a top-n window that Spark cuts before its shuffle)."""
    both = (puts.select(*CELL, F.lit(0).alias("_src"))
            .unionByName(cells.select(*CELL, F.lit(1).alias("_src"))))
    merged = both.groupBy(*COORDS).agg(F.min_by("value", "_src").alias("value"))
    w = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.desc("ts"))
    return (merged.withColumn("_v", F.row_number().over(w)).where(F.col("_v") <= max_versions)
            .select(*CELL))


def cells_get(cells: DataFrame, keys: Sequence[str] | DataFrame) -> DataFrame:
    """Distinct cells, all versions, of the given row keys."""
    return distinct_cells(where_keys(cells, keys))


def column_condition(families: Sequence[str] | None = None,
                     columns: Sequence[str] | None = None) -> Column | None:
    """Cell is of a listed family, or of a listed ``family:qualifier`` column."""
    conds = []
    if families:
        conds.append(F.col("family").isin(list(families)))
    if columns:
        # Plain comparisons of the two columns reach the scan.
        for family, _, qualifier in (c.partition(":") for c in columns):
            conds.append((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if not conds:
        return None
    return reduce(or_, conds)


def cells_scan(cells: DataFrame, start: str | None = None, stop: str | None = None,
               families: Sequence[str] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` (a pushed range filter),
    optionally narrowed to families or columns; all versions."""
    c = cells
    if start is not None:
        c = c.where(F.col("row_key") >= start)
    if stop is not None:
        c = c.where(F.col("row_key") < stop)
    cond = column_condition(families, columns)
    if cond is not None:
        c = c.where(cond)
    return distinct_cells(c)


KEY_OPS = ("prefix", "equal", "not_equal", "less", "less_equal", "greater", "greater_equal",
           "contains_ci", "regex")


def compare(col: Column, op: str, operand: str) -> Column:
    """Byte-order comparison, regular expression (found anywhere), substring
    or prefix test of a text column."""
    if op == "prefix":
        return col.startswith(operand)
    if op == "equal":
        return col == operand
    if op == "not_equal":
        return col != operand
    if op == "less":
        return col < operand
    if op == "less_equal":
        return col <= operand
    if op == "greater":
        return col > operand
    if op == "greater_equal":
        return col >= operand
    if op == "contains_ci":
        return F.lower(col).contains(operand.lower())
    if op == "contains":
        return col.contains(operand)
    if op == "regex":
        return col.rlike(operand)
    raise ValueError(f"unknown operator {op}")


def cells_filter_key(cells: DataFrame, op: str = "prefix", pattern: str = "139") -> DataFrame:
    """Distinct cells whose row key passes the ``op`` test against ``pattern``."""
    return distinct_cells(cells.where(compare(F.col("row_key"), op, pattern)))


@dataclass(frozen=True)
class ValueCondition:
    """Test of a row's newest value in one column."""

    family: str
    qualifier: str
    op: str
    operand: str


def _newest(c: ValueCondition) -> tuple[Column, Column]:
    hit = (F.col("family") == c.family) & (F.col("qualifier") == c.qualifier)
    return (F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("ts"))),
            F.max(hit))


def row_tests(cells: DataFrame, conditions: Sequence[ValueCondition], mode: str = "AND",
              keep_missing: bool = True) -> DataFrame:
    """Row keys whose newest values satisfy the conditions. One aggregation
    per row key (partial per input partition, so a very large row costs one
    row per partition in the shuffle)."""
    aggs = []
    for i, c in enumerate(conditions):
        newest, present = _newest(c)
        aggs += [newest.alias(f"_v{i}"), present.alias(f"_p{i}")]
    per_row = cells.groupBy("row_key").agg(*aggs)
    tests = [F.when(F.col(f"_p{i}"), F.coalesce(compare(F.col(f"_v{i}"), c.op, c.operand), F.lit(False)))
             .otherwise(F.lit(keep_missing)) for i, c in enumerate(conditions)]
    result = tests[0]
    for t in tests[1:]:
        result = (result & t) if mode.upper() == "AND" else (result | t)
    return per_row.where(result).select("row_key")


def rows_matching(cells: DataFrame, conditions: Sequence[ValueCondition], mode: str = "AND",
                  keep_missing: bool = True) -> DataFrame:
    """All cells of the rows whose newest values satisfy the conditions: the
    passing row keys are semi-joined back, a join AQE splits when one row is
    very large."""
    if not conditions:
        return distinct_cells(cells)
    keys = row_tests(cells, conditions, mode, keep_missing)
    return distinct_cells(cells.join(keys, "row_key", "left_semi"))


def cells_filter_column(cells: DataFrame, families: Sequence[str] | None = ("ext",),
                        qualifier_prefixes: Sequence[str] | None = ("tag_",)) -> DataFrame:
    """Distinct cells of the listed families whose qualifier starts with a listed prefix; an empty list
    passes everything."""
    c = cells
    if families:
        c = c.where(F.col("family").isin(list(families)))
    if qualifier_prefixes:
        cond = F.lit(False)
        for p in qualifier_prefixes:
            cond = cond | F.col("qualifier").startswith(p)
        c = c.where(cond)
    return distinct_cells(c)


def cells_page(cells: DataFrame, after: str | None = None, size: int = 10,
               conditions: Sequence[ValueCondition] | None = None, mode: str = "AND",
               keep_missing: bool = True) -> DataFrame:
    """Cells of the next ``size`` rows after ``after`` in key order. The key
    range filter reaches the scan; each partition proposes only its ``size``
    smallest keys, and the ``size`` page keys are broadcast to the semi join."""
    c = cells.where(F.col("row_key") > after) if after is not None else cells
    if conditions:
        c = rows_matching(c, conditions, mode, keep_missing)
    page = smallest_distinct(c, "row_key", size)
    return distinct_cells(c.join(F.broadcast(page), "row_key", "left_semi"))


def cells_delete(cells: DataFrame, keys: Sequence[str] | DataFrame, column: tuple[str, str] | None = None) -> DataFrame:
    """Remove whole rows, or only the newest version of one column in the
    listed rows (with its exact copies); returns the remaining distinct cells."""
    if column is None:
        return distinct_cells(where_keys(cells, keys, keep=False))
    fam, qual = column
    hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
    listed = where_keys(cells, keys).where(hit)
    newest = listed.groupBy("row_key").agg(F.max("ts").alias("ts")).select(
        "row_key", F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), "ts")
    return distinct_cells(cells.join(newest, COORDS, "left_anti"))


def cells_purge(cells: DataFrame, start_ts: int, end_ts: int) -> DataFrame:
    """Drop every whole row with any cell in ``[start_ts, end_ts)``: the
    distinct keys touched in the range (de-duplicated map-side) are
    anti-joined, a join AQE splits when one row is very large."""
    touched = cells.where(F.col("ts").between(start_ts, end_ts - 1)).select("row_key").distinct()
    return distinct_cells(cells.join(touched, "row_key", "left_anti"))


def salted_key(key: Column) -> Column:
    """8 upper-case hex digits of the key's MD5, an underscore, the key."""
    return F.concat(F.upper(F.substring(F.md5(key), 1, 8)), F.lit("_"), key)


def salt_range(salted: Column, split_points: Sequence[str] | None = None) -> Column:
    """Range index of a salted key: its first hex digit (16 ranges), or the
    number of split points at or below it."""
    if not split_points:
        return F.conv(F.substring(salted, 1, 1), 16, 10).cast("int")
    idx = F.lit(0)
    for p in sorted(split_points):
        idx = idx + (salted >= p).cast("int")
    return idx


def cells_salt_keys(cells: DataFrame) -> DataFrame:
    """Distinct cells with the row key replaced by its salted form."""
    return distinct_cells(cells).withColumn("row_key", salted_key(F.col("row_key")))


def salted_get(salted: DataFrame, keys: DataFrame, split_points: Sequence[str] | None = None) -> DataFrame:
    """Distinct cells of the original row keys in ``keys``, from cells stored
    under salted keys in folders ``key_range``. The range of each key follows
    from the key itself, so the scan skips all folders that hold none."""
    salt = salted_key(F.col("row_key"))
    wanted = keys.select("row_key").distinct().select(
        F.col("row_key").alias("original"), salt.alias("row_key"), salt_range(salt, split_points).alias("key_range"))
    # One value per range: 16, or the number of split points and one.
    ranges = [r[0] for r in wanted.select("key_range").distinct().collect()]
    found = salted.where(F.col("key_range").isin(ranges)).join(wanted, ["key_range", "row_key"])
    return found.dropDuplicates(COORDS).select(
        F.col("original").alias("row_key"), F.col("row_key").alias("salted_key"), "family", "qualifier", "ts", "value")


def cells_copy(cells: DataFrame, columns: Sequence[str] = ("info:area", "info:price")) -> DataFrame:
    """Distinct cells of the listed families (``family``) or columns (``family:qualifier``)."""
    fams = [c for c in columns if ":" not in c]
    cols = [c for c in columns if ":" in c]
    cond = column_condition(fams, cols)
    return distinct_cells(cells.where(cond) if cond is not None else cells.where(F.lit(False)))


def cells_count(cells: DataFrame) -> DataFrame:
    """Distinct rows, columns and cells, and stored rows: three nested
    groupings, each combined map-side before its shuffle, so no task sees
    more than one partial row per key and input partition."""
    per_cell = cells.groupBy(*COORDS).agg(F.count(F.lit(1)).alias("copies"))
    per_col = per_cell.groupBy("row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("stored"))
    per_row = per_col.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("columns"), F.sum("versions").alias("cells"), F.sum("stored").alias("stored"))
    return per_row.agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.sum("columns"), F.lit(0)).cast("long").alias("columns"),
                       F.coalesce(F.sum("cells"), F.lit(0)).cast("long").alias("cells"),
                       F.coalesce(F.sum("stored"), F.lit(0)).cast("long").alias("stored"))


def cells_compare(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per coordinate on which two cell tables disagree: ``status``
    is ``only_left``, ``only_right`` or ``differs``, with the value of each
    side. Both tables are grouped together once; copies collapse before the
    shuffle."""
    sides = left.select(*COORDS, F.struct("value").alias("l"), F.lit(None).alias("r")).unionByName(
        right.select(*COORDS, F.lit(None).alias("l"), F.struct("value").alias("r")))
    # A struct is there even when its value is null.
    both = sides.groupBy(*COORDS).agg(F.max("l").alias("l"), F.max("r").alias("r")).where(~F.col("l").eqNullSafe(F.col("r")))
    status = F.when(F.col("r").isNull(), "only_left").when(F.col("l").isNull(), "only_right").otherwise("differs")
    return both.select(*COORDS, status.alias("status"), F.col("l.value").alias("left_value"), F.col("r.value").alias("right_value"))


def index_entries(cells: DataFrame, family: str = "info", qualifier: str = "phone") -> DataFrame:
    """``index_key, row_key, ts`` for keys with an underscore and a phone
    cell: ``<newest phone>_<time part of the key>`` and the time it was written."""
    c = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)
                    & F.col("row_key").contains("_"))
    newest = c.groupBy("row_key").agg(F.max_by("value", "ts").alias("phone"), F.max("ts").alias("ts"))
    suffix = F.expr("substr(row_key, instr(row_key, '_') + 1)")
    return newest.select(F.concat(F.col("phone"), F.lit("_"), suffix).alias("index_key"), "row_key", "ts")


def secondary_index(cells: DataFrame, family: str = "info", qualifier: str = "phone") -> DataFrame:
    """The index from a called number and call time to the row key."""
    return index_entries(cells, family, qualifier).select("index_key", "row_key")


def updated_index(entries: DataFrame, puts: DataFrame) -> DataFrame:
    """``entries`` after a write batch, with the entry before it as
    ``previous_key`` (null for a new row). Only the batch is read, not the
    cells: a written phone replaces an entry unless the entry is newer."""
    new = index_entries(puts).select("row_key", F.struct("ts", "index_key").alias("new"))
    both = entries.select("row_key", F.struct("ts", "index_key").alias("old")).join(new, "row_key", "full")
    wins = F.col("old").isNull() | (F.col("new.ts") >= F.col("old.ts"))
    return both.withColumn("now", F.when(wins, F.col("new")).otherwise(F.col("old"))).select(
        "row_key", "now.index_key", F.col("old.index_key").alias("previous_key"), "now.ts")


def lookup_index(index: DataFrame, cells: DataFrame, low: str, high: str) -> DataFrame:
    """Cells of the rows whose index key lies in ``[low, high)``."""
    keys = index.where((F.col("index_key") >= low) & (F.col("index_key") < high)).select("row_key")
    return distinct_cells(cells.join(keys, "row_key", "left_semi"))


def call_counts(cells: DataFrame) -> DataFrame:
    """Distinct call records per phone (the key's text before ``_``)."""
    return (cells.select(F.substring_index("row_key", "_", 1).alias("phone"), "row_key")
            .groupBy("phone").agg(F.count_distinct("row_key").alias("call_count")))
