"""Row-level jobs over the raw action table: repeats, id-list lines, order
and payment reconciliation, time columns, packed session records and the
validated, typed ingest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.parsing import action_ts, id_list, id_list_elements, whole_number

ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def dedupe_rows(df: DataFrame, ranges: Sequence[str] = ()) -> DataFrame:
    """Distinct rows over all columns (nulls equal); a hash aggregate with
    map-side de-duplication before the shuffle.

    With ``ranges``, the result is also divided into ranges of these columns,
    in the same shuffle. The other columns divide what is equal in them, so
    only copies of one row have to meet in a task. They do so before they are
    dropped: use the plain form where single rows come in millions of copies.
    """
    if not ranges:
        return df.dropDuplicates()
    columns = [*ranges, *(c for c in df.columns if c not in ranges)]
    # Copies are neighbours after one sort, which takes less memory than a hash table of all rows.
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(*ranges))
    return df.repartitionByRange(*columns).withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def order_product_lines(actions: DataFrame) -> DataFrame:
    """One row per non-empty element of the order and pay product lists,
    with its 1-based position; non-numeric elements keep a null id."""
    empty = F.array().cast("array<struct<role:string,position:int,product_id:bigint>>")

    def tagged(col: str, role: str) -> Column:
        return F.coalesce(F.transform(id_list_elements(col), lambda e: F.struct(
            F.lit(role).alias("role"), e["position"].alias("position"), e["id"].alias("product_id"))), empty)

    lines = F.concat(tagged("order_product_ids", "order"), tagged("pay_product_ids", "pay"))
    return actions.select("session_id", "action_time", F.inline(lines))


def paid_orders_reconcile(actions: DataFrame) -> DataFrame:
    """Per session with any order or pay element: distinct ordered and paid
    ids, whether the lists agree, and the ordered ids never paid."""
    empty = F.array().cast("array<struct<role:string,id:bigint>>")

    def tagged(col: str, role: str) -> Column:
        return F.coalesce(F.transform(id_list(col), lambda x: F.struct(F.lit(role).alias("role"),
                                                                       x.alias("id"))), empty)

    elems = actions.select("session_id", F.inline(F.concat(tagged("order_product_ids", "order"),
                                                           tagged("pay_product_ids", "pay"))))
    per = elems.groupBy("session_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("role") == "order", F.col("id")))).alias("ordered_products"),
        F.sort_array(F.collect_set(F.when(F.col("role") == "pay", F.col("id")))).alias("paid_products"))
    o, p = F.col("ordered_products"), F.col("paid_products")
    return per.select(
        "session_id", "ordered_products", "paid_products",
        (F.size(o) == F.size(p)).alias("same_size"),
        ((F.size(o) > 0) & (F.size(p) > 0) & (o == p)).alias("same_members"),
        F.array_join(F.array_except(o, p), ",").alias("unpaid"))


def visit_time_columns(actions: DataFrame, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Typed action time and reporting keys; all null when the time fails to parse."""
    ts = action_ts("action_time")
    as_of_ts = F.to_timestamp(F.lit(as_of))
    return actions.select(
        "session_id", "action_time", ts.alias("action_ts"),
        F.date_format(ts, "yyyy-MM-dd_HH").alias("date_hour"),
        F.date_format(ts, "yyyyMMdd").alias("day_key"),
        (F.unix_seconds(as_of_ts) - F.unix_seconds(ts)).alias("seconds_before_as_of"),
        (ts < as_of_ts).alias("before_as_of"))


def _all_whole(col: str) -> Column:
    elems = F.split(F.col(col), ",")
    return F.coalesce(F.forall(elems, lambda e: (F.trim(e) == "") | whole_number(e).isNotNull()),
                      F.lit(True))


def validation_reason(actions: DataFrame) -> Column:
    """Why a raw action row is invalid, or null when it is valid."""
    ts = action_ts("action_time")
    checks = [
        (F.col("session_id").isNull() | (F.col("session_id") == ""), "empty session_id"),
        (F.col("user_id").isNull(), "null user_id"),
        (ts.isNull(), "unreadable action_time"),
        (F.col("date").isNull() | (F.col("date") != F.date_format(ts, "yyyy-MM-dd")), "date differs from action_time"),
    ] + [(~_all_whole(c), f"non-numeric element in {c}") for c in ID_LIST_COLUMNS]
    reason = None
    for cond, text in checks:
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    return reason


def typed_actions(valid: DataFrame) -> DataFrame:
    """Typed columns of validated rows; id lists become arrays in written order."""
    return valid.select(
        action_ts("action_time").alias("action_ts"), F.to_date("date").alias("date"),
        "user_id", "session_id", "page_id", "search_keyword", "click_category_id", "click_product_id",
        *[id_list(c).alias(c) for c in ID_LIST_COLUMNS],
        whole_number("city_id").alias("city_id"))


def with_validation(actions: DataFrame, ranges: Sequence[str] = ()) -> DataFrame:
    """Distinct raw rows with their ``reason`` (null when valid), divided as ``dedupe_rows`` does."""
    return dedupe_rows(actions, ranges).withColumn("reason", validation_reason(actions))


def split_validated(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, invalid raw rows with a reason) of ``with_validation`` output."""
    return typed_actions(checked.where(F.col("reason").isNull())), checked.where(F.col("reason").isNotNull())


def split_valid(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed distinct valid rows, distinct invalid raw rows with a reason)."""
    return split_validated(with_validation(actions))


def packed_field(packed: Column, key: str) -> Column:
    """Value stored under ``key`` in a ``k=v|k=v`` record: the first
    occurrence wins and a missing key reads as the empty string."""
    hits = F.filter(F.split(packed, r"\|"), lambda e: e.startswith(f"{key}="))
    first = F.try_element_at(hits, F.lit(1))
    return F.coalesce(F.substring(first, len(key) + 2, 1 << 30), F.lit(""))


def set_packed_field(packed: Column, key: str, value: Column) -> Column:
    """Replace the first value of an existing ``key``; a missing key is not added."""
    parts = F.split(packed, r"\|")
    first = F.array_position(parts, F.try_element_at(F.filter(parts, lambda e: e.startswith(f"{key}=")), F.lit(1)))
    changed = F.transform(parts, lambda e, i: F.when(
        i + 1 == first, F.concat(F.lit(f"{key}="), value.cast("string"))).otherwise(e))
    return F.array_join(changed, "|")


def pack_session_record(sessions: DataFrame) -> Column:
    """``sessionid=..|searchKeywords=..|clickCategoryIds=..|visitLength=..|
    stepLength=..|startTime=yyyy-MM-dd HH:mm:ss`` for a session profile."""
    return F.concat_ws(
        "|",
        F.concat(F.lit("sessionid="), F.col("session_id")),
        F.concat(F.lit("searchKeywords="), F.array_join("search_keywords", ",")),
        F.concat(F.lit("clickCategoryIds="), F.array_join("click_category_ids", ",")),
        F.concat(F.lit("visitLength="), F.col("visit_length").cast("string")),
        F.concat(F.lit("stepLength="), F.col("step_length").cast("string")),
        F.concat(F.lit("startTime="), F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")))


def unpack_session_records(sessions: DataFrame) -> DataFrame:
    packed = sessions.select("session_id", "click_category_ids",
                             pack_session_record(sessions).alias("packed"))
    p = F.col("packed")
    return packed.select(
        "session_id", "packed",
        packed_field(p, "visitLength").try_cast("bigint").alias("visit_length"),
        packed_field(p, "stepLength").try_cast("bigint").alias("step_length"),
        set_packed_field(p, "stepLength", F.size("click_category_ids")).alias("updated"))
