"""Physical-plan checks: pushed filters, pruned columns, early top-n limits,
single shuffles and no Python evaluation in the built-in paths."""

import contextlib
import io

import pytest

from clicklens.operators import actions, cells, journeys, products
from clicklens.plans import pages, relational, sessions, traffic, weblogs
from clicklens.session import checkpointed
from clicklens.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_session_filters_reach_the_scans(spark, root):
    p = plan(sessions.top_categories(spark, root))
    assert "GreaterThanOrEqual(date,2024-03-04)" in p and "LessThanOrEqual(date,2024-03-13)" in p
    assert "GreaterThanOrEqual(age,22)" in p and "EqualTo(sex,female)" in p
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<user_id:bigint,age:int,sex:string>" in p


def test_top_n_windows_limit_early(spark, root):
    clicks = products.product_clicks(read_table(spark, root, "user_visit_action"))
    enriched = products.enrich_product_clicks(clicks, read_table(spark, root, "city_info"),
                                              read_table(spark, root, "product_info"))
    assert plan(products.area_top_products(enriched)).count("WindowGroupLimit") >= 2


def test_cell_versions_limit_early(spark, root):
    c = read_table(spark, root, "cells")
    for df in (cells.cells_latest(c), cells.cells_upsert(c, read_table(spark, root, "cell_puts"))):
        assert plan(df).count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("query", [sessions.top_categories, pages.page_conversion, traffic.phone_region_traffic,
                                   weblogs.normalize_addresses, relational.customer_average_order,
                                   ])
def test_no_python_evaluation(spark, root, query):
    p = plan(query(spark, root))
    assert "PythonUDF" not in p and "EvalPython" not in p and "PythonRDD" not in p


def test_range_scan_is_pushed(spark, root):
    p = plan(cells.cells_scan(read_table(spark, root, "cells"), "138", "139"))
    assert "GreaterThanOrEqual(row_key,138)" in p and "LessThan(row_key,139)" in p


def test_column_conditions_reach_the_cell_scan(spark, root):
    p = plan(cells.cells_scan(read_table(spark, root, "cells"), columns=["info:name", "info:a:b"]))
    assert "EqualTo(family,info)" in p and "EqualTo(qualifier,a:b)" in p


def test_raw_actions_are_shuffled_once_for_repeats_and_days(spark, root):
    raw = read_table(spark, root, "user_visit_action")
    p = plan(actions.with_validation(raw, ranges=["date", "session_id"]))
    assert p.count("- Exchange (") == 1 and "rangepartitioning(date" in p


def test_product_pairs_are_final_once_counted(spark, root):
    lines = checkpointed(journeys.basket_lines(read_table(spark, root, "user_visit_action")))
    p = plan(journeys.ordered_together(lines))
    assert "keys [1]: [basket" in p and "keys [1]: [product_a" not in p and "keys [1]: [product_b" not in p
