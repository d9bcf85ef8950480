import pytest

from clicklens.plans import pages, products
from tests.oracle import check, duck


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_page_transitions(spark, root, con):
    check(pages.page_transitions(spark, root), con, pages.PAGE_TRANSITIONS_SQL,
          columns=["from_page", "to_page", "pv"])


def test_page_conversion(spark, root, con):
    check(pages.page_conversion(spark, root), con, pages.PAGE_CONVERSION_SQL,
          columns=["step", "from_page", "to_page", "pv", "rate"])


def test_page_conversion_job(spark, root, con):
    pages.page_conversion_job(spark, root).collect()
    check(pages.page_conversion_job(spark, root), con, pages.PAGE_CONVERSION_JOB_SQL)


def test_page_conversion_job_without_flow(spark, root):
    assert pages.page_conversion_job(spark, root, task_id=2).count() == 0


def test_collect_session_pages(spark, root, con):
    check(pages.collect_session_pages(spark, root), con, pages.COLLECT_SESSION_PAGES_SQL)


def test_actions_per_page(spark, root, con):
    check(pages.actions_per_page(spark, root), con, pages.ACTIONS_PER_PAGE_SQL)


def test_enrich_product_clicks(spark, root, con):
    check(products.enrich_product_clicks(spark, root), con, products.ENRICH_PRODUCT_CLICKS_SQL)


def test_area_product_clicks(spark, root, con):
    check(products.area_product_clicks(spark, root), con, products.AREA_PRODUCT_CLICKS_SQL)


def test_area_top3_product_job(spark, root, con):
    check(products.area_top3_product_job(spark, root), con, products.AREA_TOP3_PRODUCT_JOB_SQL)


def test_city_labels(spark, root, con):
    check(products.city_labels(spark, root), con, products.CITY_LABELS_SQL)


def test_area_city_lists(spark, root, con):
    check(products.area_city_lists(spark, root), con, products.AREA_CITY_LISTS_SQL)


def test_product_status_fields(spark, odd_root):
    check(products.product_status_fields(spark, odd_root), duck(odd_root), products.PRODUCT_STATUS_FIELDS_SQL)


def test_click_product_names(spark, root, con):
    check(products.click_product_names(spark, root), con, products.CLICK_PRODUCT_NAMES_SQL)


def test_session_pages_long(spark, root, con):
    check(pages.session_pages_long(spark, root), con, pages.SESSION_PAGES_LONG_SQL,
          columns=["session_id", "position", "page_id"])
