import pytest
from pyspark.sql import functions as F

from clicklens.functions import cleansing as C
from clicklens.functions.sql_helpers import register_sql_helpers
from clicklens.plans import relational, weblogs
from tests.oracle import check, duck


@pytest.fixture(scope="module")
def con(odd_root):
    return duck(odd_root)


def test_clean_access_log(spark, odd_root, con, scratch_dir):
    check(weblogs.clean_access_log(spark, odd_root, f"{scratch_dir}/clean"), con, weblogs.CLEAN_ACCESS_LOG_SQL)


def test_normalize_addresses(spark, odd_root, con):
    check(weblogs.normalize_addresses(spark, odd_root), con, weblogs.NORMALIZE_ADDRESSES_SQL)


def test_fingerprint_requests(spark, odd_root, con):
    check(weblogs.fingerprint_requests(spark, odd_root), con, weblogs.FINGERPRINT_REQUESTS_SQL)


def test_type_audit_access_log(spark, odd_root, con):
    check(weblogs.type_audit_access_log(spark, odd_root), con, weblogs.TYPE_AUDIT_ACCESS_LOG_SQL)


def test_large_responses(spark, odd_root, con):
    check(weblogs.large_responses(spark, odd_root), con, weblogs.LARGE_RESPONSES_SQL)


def test_customer_orders_sorted(spark, root):
    check(relational.customer_orders_sorted(spark, root), duck(root), relational.CUSTOMER_ORDERS_SORTED_SQL,
          ordered=True)


def test_customer_average_order(spark, root):
    check(relational.customer_average_order(spark, root), duck(root), relational.CUSTOMER_AVERAGE_ORDER_SQL)


def test_teen_users_sql(spark, odd_root, con):
    check(relational.teen_users_sql(spark, odd_root), con, relational.TEEN_USERS_SQL)


def test_sql_with_functions(spark, odd_root, con):
    check(relational.sql_with_functions(spark, odd_root), con, relational.SQL_WITH_FUNCTIONS_SQL)


def test_normalize_user_strings(spark, odd_root, con):
    check(relational.normalize_user_strings(spark, odd_root), con, relational.NORMALIZE_USER_STRINGS_SQL)


def test_worked_examples(spark):
    row = spark.createDataFrame(
        [('"31/Aug/2015:00:04:37 +0800"', "192.168.21.97", "00:50:56:bc:00:02"),
         ("31/August/2015:00:04:37", "  ", "00-50-56-BC-00-02"),
         ("-", "300.1.1.1", "")], "t string, ip string, mac string")
    got = row.select(C.access_time_compact("t").alias("t"), C.ipv4_to_long("ip").alias("ip"),
                     C.mac_to_long("mac").alias("m"), C.mac_text("mac").alias("mt")).collect()
    assert [tuple(r) for r in got] == [
        ("20150831000437", 3232240993, 345052545026, "00:50:56:bc:00:02"),
        ("", 0, 345052545026, "00:50:56:bc:00:02"),
        ("", None, 0, "")]
    back = spark.range(1).select(C.long_to_ipv4(F.lit(3232240993)).alias("ip"),
                                 C.long_to_mac(F.lit(345052545026)).alias("mac")).first()
    assert (back.ip, back.mac) == ("192.168.21.97", "00:50:56:bc:00:02")


def test_sql_helpers_by_name(spark):
    register_sql_helpers(spark)
    r = spark.sql("SELECT concat_long_string(5, NULL, ':') AS a, format_access_time('31/Aug/2015:00:04:37 +0800') AS b, "
                  "format_access_time('bad') AS c, phone_to_area('13912345678') AS d, remove_quotes('\"x\"') AS e, "
                  "json_field('{\"product_status\": \"0\"}', 'product_status') AS f").first()
    assert tuple(r) == ("5:null", "20150831000437", "", "shanghai", "x", "0")


def test_customer_orders_merge_outer(spark, root):
    check(relational.customer_orders_merge_outer(spark, root), duck(root), relational.CUSTOMER_ORDERS_MERGE_OUTER_SQL)
