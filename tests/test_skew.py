from pyspark.sql import functions as F

from clicklens.operators import skew
from tests.oracle import assert_same_rows, spark_rows


def _no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return old


def test_salted_and_split_joins_equal_plain_join(spark):
    # One key owns most rows; key 3 has no partner and partner 9 has no rows.
    big = spark.createDataFrame([(1, i % 7) for i in range(400)] + [(2, 1), (2, 1), (3, 5)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (9, "z")], "k long, name string")
    old = _no_broadcast(spark)
    try:
        hot = skew.hot_keys(big, "k", 0.5)
        assert [r.k for r in hot.collect()] == [1]
        plain = spark_rows(big.join(small, "k", "inner"))
        for how in ("inner", "left"):
            want = spark_rows(big.join(small, "k", how))
            assert_same_rows(spark_rows(skew.salted_join(big, small, "k", hot, how, partitions=8)), want)
        assert_same_rows(spark_rows(skew.skew_split_join(big, small, "k", hot)), plain)
        agg = skew.salted_aggregate(big, "k", "v", 5)
        want = big.groupBy("k").agg(F.count("v"), F.sum("v"), F.min("v"), F.max("v"))
        assert_same_rows(spark_rows(agg), spark_rows(want))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_results_do_not_depend_on_partition_count(spark):
    big = spark.createDataFrame([(i % 3, i) for i in range(300)], "k long, v long")
    a = spark_rows(skew.per_user_activity(big.select(F.col("k").alias("user_id"), F.col("v").cast("string").alias("session_id"),
                                                     F.lit("2024-03-01").alias("date"))))
    b = spark_rows(skew.per_user_activity(big.repartition(17).select(
        F.col("k").alias("user_id"), F.col("v").cast("string").alias("session_id"), F.lit("2024-03-01").alias("date"))))
    assert_same_rows(a, b)
