"""What users do over time: from click to payment, from ad to payment, and
which products they order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.parsing import action_ts, id_list

USER_PRODUCT = ["user_id", "product_id"]


def product_funnel(actions: DataFrame) -> DataFrame:
    """Per clicked product: users who clicked it, who ordered it at or after
    their first click, and who paid for it at or after that order.

    Each step keeps one time per user and product and is joined on these two
    keys, so the steps share their partitioning. Actions without a readable
    time are left out; repeated rows change nothing.
    """
    timed = actions.select("*", action_ts("action_time").alias("at")).where(F.col("at").isNotNull())

    def listed(ids: str) -> DataFrame:
        return timed.select("user_id", F.explode(id_list(ids)).alias("product_id"), "at").distinct()

    def first_after(steps: DataFrame, before: DataFrame, start: str, name: str) -> DataFrame:
        return (steps.join(before, USER_PRODUCT).where(F.col("at") >= F.col(start))
                .groupBy(*USER_PRODUCT).agg(F.min("at").alias(name)))

    clicked = (timed.where(F.col("click_product_id").isNotNull())
               .groupBy("user_id", F.col("click_product_id").alias("product_id")).agg(F.min("at").alias("clicked")))
    ordered = first_after(listed("order_product_ids"), clicked, "clicked", "ordered")
    paid = first_after(listed("pay_product_ids"), ordered, "ordered", "paid")
    steps = clicked.join(ordered, USER_PRODUCT, "left").join(paid, USER_PRODUCT, "left")
    return steps.groupBy("product_id").agg(*(F.count(step).alias(step) for step in ("clicked", "ordered", "paid")))


def payments(actions: DataFrame) -> DataFrame:
    """``session_id, user_id, paid_ms`` of each action that pays for a product
    at a readable time."""
    return (actions.where(F.size(id_list("pay_product_ids")) > 0)
            .select("session_id", "user_id", F.unix_millis(action_ts("action_time")).alias("paid_ms"))
            .where(F.col("paid_ms").isNotNull()))


def credited_payments(paid: DataFrame, clicks: DataFrame, hours: int = 24) -> DataFrame:
    """Each of ``paid`` with the ad (``ad_id, click_ms``) its user clicked
    last, if that was at most ``hours`` before. Of clicks in the same
    millisecond the smallest ad wins. ``clicks`` has ``user_id, ad_id, ms``.

    Clicks and payments of one user meet hour by hour, so a very active user
    is spread over many tasks. What is still open from earlier hours comes in
    as one row per user and hour.
    """
    # The largest such pair is the latest click, and the smallest ad among equals.
    click = F.struct(F.col("ms").alias("ms"), F.bitwise_not("ad_id").alias("not_ad"))
    events = clicks.select("user_id", "ms", click.alias("click"), F.lit(None).cast("string").alias("session_id"),
                           F.lit(False).alias("pays")).unionByName(
        paid.select("user_id", F.col("paid_ms").alias("ms"), "session_id", F.lit(True).alias("pays")),
        allowMissingColumns=True).withColumn("hour", F.floor(F.col("ms") / 3_600_000))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("user_id", "hour").agg(F.max("click").alias("click"))
               .withColumn("click", F.max("click").over(earlier)).where(F.col("click").isNotNull())
               .select("user_id", "hour", "click", F.col("click.ms").alias("ms"), F.lit(False).alias("pays")))
    # A range frame: clicks of the payment's own millisecond count too.
    so_far = Window.partitionBy("user_id", "hour").orderBy("ms").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = events.unionByName(carried, allowMissingColumns=True).withColumn("last", F.max("click").over(so_far))
    return last.where(F.col("pays") & (F.col("ms") - F.col("last.ms") <= hours * 3_600_000)).select(
        "session_id", "user_id", F.col("ms").alias("paid_ms"), F.bitwise_not("last.not_ad").alias("ad_id"),
        F.col("last.ms").alias("click_ms"))


def ad_effect(clicks: DataFrame, credited: DataFrame) -> DataFrame:
    """Clicks, credited payments and paying users of every clicked ad."""
    seen = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks"))
    earned = credited.groupBy("ad_id").agg(F.count("*").alias("payments"), F.count_distinct("user_id").alias("payers"))
    return seen.join(earned, "ad_id", "left").na.fill(0, ["payments", "payers"])


def basket_lines(actions: DataFrame) -> DataFrame:
    """Each product that a session ordered, once, as ``basket, product_id``.
    Baskets are numbers, which take less room in later shuffles than session
    ids; they are valid for one run, so store the lines before using them twice.
    Lines without a session have no number."""
    ordered = actions.select("session_id", F.explode(id_list("order_product_ids")).alias("product_id"))
    number = F.when(F.col("session_id").isNotNull(), F.monotonically_increasing_id())
    baskets = ordered.groupBy("session_id").agg(F.collect_set("product_id").alias("products")).withColumn("basket", number)
    return baskets.select("basket", F.explode("products").alias("product_id"))


def ordered_together(lines: DataFrame) -> DataFrame:
    """How many baskets hold both products of a pair, and ``lift``: how far
    that exceeds what independent orders would give. Every pair that shares a
    basket is there, with the smaller id first."""
    per_product = lines.groupBy("product_id").agg(F.count("*").alias("baskets"))
    total = lines.agg(F.count_distinct("basket")).first()[0]
    # The counts join the lines, not the pairs, which are many more. Short lines make
    # many pairs, so the number of partitions is fixed, not lowered to fit the lines' size.
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = lines.join(per_product, "product_id").repartition(partitions, "basket")
    a, b = (counted.select("basket", F.col("product_id").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}"))
            for side in "ab")
    # Each product stands next to its count, so that both compress as one value.
    pairs = (a.join(b, "basket").where("product_a < product_b")
             .groupBy("product_a", "baskets_a", "product_b", "baskets_b").agg(F.count("*").alias("together")))
    lift = F.col("together") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "together", "baskets_a", "baskets_b", lift.alias("lift"))
