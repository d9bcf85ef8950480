"""Session analysis: profile, enrich, filter, measure, sample and rank the
sessions of user actions.

A session is every action sharing a ``session_id``. All steps are built-in
aggregates and windows: profiling is one hash/object aggregate keyed by
session (partial aggregation before the shuffle), and every ranking ends in a
deterministic tie-breaker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.parsing import action_ts, half_up_ratio, id_list

PROFILE_COLUMNS = ["session_id", "user_id", "search_keywords", "click_category_ids",
                   "start_time", "visit_length", "step_length"]
USER_COLUMNS = ["age", "professional", "city", "sex"]
DETAIL_COLUMNS = ["user_id", "session_id", "page_id", "action_time", "search_keyword",
                  "click_category_id", "click_product_id", "order_category_ids",
                  "order_product_ids", "pay_category_ids", "pay_product_ids"]

# Inclusive duration buckets in seconds and step-count buckets: (column, low, high).
DURATION_BUCKETS = [
    ("visit_length_1s_3s", 1, 3), ("visit_length_4s_6s", 4, 6), ("visit_length_7s_9s", 7, 9),
    ("visit_length_10s_30s", 10, 30), ("visit_length_30s_60s", 31, 60),
    ("visit_length_1m_3m", 61, 180), ("visit_length_3m_10m", 181, 600),
    ("visit_length_10m_30m", 601, 1800), ("visit_length_30m", 1801, None),
]
STEP_BUCKETS = [
    ("step_length_1_3", 1, 3), ("step_length_4_6", 4, 6), ("step_length_7_9", 7, 9),
    ("step_length_10_30", 10, 30), ("step_length_30_60", 31, 60), ("step_length_60", 61, None),
]


def in_date_range(actions: DataFrame, start_date: str | None = None,
                  end_date: str | None = None, column: str = "date") -> DataFrame:
    """Rows whose ``yyyy-MM-dd`` text date lies in the inclusive range; an
    unset bound is open. Comparing the text keeps the filter pushable."""
    if start_date is not None:
        actions = actions.where(F.col(column) >= F.lit(start_date))
    if end_date is not None:
        actions = actions.where(F.col(column) <= F.lit(end_date))
    return actions


def session_aggregate(actions: DataFrame, start_date: str | None = None,
                      end_date: str | None = None) -> DataFrame:
    """One profile row per session over actions whose time parses.

    Keywords are the distinct non-empty ones compared exactly; categories the
    distinct non-null clicked ones; both sorted. Repeated rows count.
    """
    a = in_date_range(actions, start_date, end_date)
    a = (a.select("session_id", "user_id", "search_keyword", "click_category_id",
                  action_ts("action_time").alias("ts"))
         .where(F.col("ts").isNotNull()))
    return a.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.collect_set(F.when(F.col("search_keyword") != "", F.col("search_keyword"))))
        .alias("search_keywords"),
        F.sort_array(F.collect_set("click_category_id")).alias("click_category_ids"),
        F.min("ts").alias("start_time"),
        (F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).alias("visit_length"),
        F.count(F.lit(1)).alias("step_length"),
    )


def enrich_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Attach age, profession, city and sex; sessions of unknown users drop
    out. Profiles are far fewer than actions, and AQE chooses broadcast or
    sort-merge from the measured sizes and splits a skewed user's partition."""
    u = users.select("user_id", *USER_COLUMNS)
    return sessions.join(u, "user_id", "inner").select(*PROFILE_COLUMNS, *USER_COLUMNS)


def _isin(col: str, values: Sequence | None) -> Column | None:
    if not values:
        return None
    return F.col(col).isin(list(values))


def _overlaps(col: str, values: Sequence | None) -> Column | None:
    vals = [v for v in (values or ()) if v is not None]
    if not vals:
        return None
    return F.arrays_overlap(F.col(col), F.array(*[F.lit(v) for v in vals]))


def session_filter_condition(start_age: int | None = None, end_age: int | None = None,
                             professionals: Sequence[str] | None = None,
                             cities: Sequence[str] | None = None, sex: str | None = None,
                             keywords: Sequence[str] | None = None,
                             category_ids: Sequence[int] | None = None) -> Column:
    """AND of the set conditions; an unset one passes everything. The age
    range applies only when both bounds are set. A null user field makes its
    condition null, which a filter treats as failing. The conditions are
    plain comparisons, so Catalyst pushes those on user fields below the
    join into the user table scan."""
    conds: list[Column] = []
    if start_age is not None and end_age is not None:
        conds.append(F.col("age").between(start_age, end_age))
    for c in (_isin("professional", professionals), _isin("city", cities),
              F.col("sex") == F.lit(sex) if sex is not None else None,
              _overlaps("search_keywords", keywords),
              _overlaps("click_category_ids", category_ids)):
        if c is not None:
            conds.append(c)
    cond = F.lit(True)
    for c in conds:
        cond = cond & c
    return cond


def filter_sessions(enriched: DataFrame, **conditions) -> DataFrame:
    """Enriched sessions passing the task conditions (see ``session_filter_condition``)."""
    return enriched.where(session_filter_condition(**conditions))


def session_details(actions: DataFrame, sessions: DataFrame, start_date: str | None = None,
                    end_date: str | None = None) -> DataFrame:
    """All raw actions in the date range of the given sessions (a left semi
    join, so repeats stay), without date and city_id."""
    a = in_date_range(actions, start_date, end_date)
    return a.join(sessions.select("session_id"), "session_id", "left_semi").select(*DETAIL_COLUMNS)


def _role_ids(ids: Column, role: str) -> Column:
    return F.transform(ids, lambda x: F.struct(x.alias("category_id"), F.lit(role).alias("role")))


def category_roles(actions: DataFrame, *keys: str) -> DataFrame:
    """One row per (category_id, role) occurrence, with the columns ``keys``:
    the click category, and every numeric element of the order and pay
    category lists."""
    click = F.when(F.col("click_category_id").isNotNull(),
                   F.array(F.struct(F.col("click_category_id").alias("category_id"),
                                    F.lit("click").alias("role"))))
    empty = F.array().cast("array<struct<category_id:bigint,role:string>>")
    roles = F.concat(F.coalesce(click, empty),
                     F.coalesce(_role_ids(id_list("order_category_ids"), "order"), empty),
                     F.coalesce(_role_ids(id_list("pay_category_ids"), "pay"), empty))
    return actions.select(*keys, F.inline(roles))


def category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category in a single aggregation
    (partial counts are combined map-side before the shuffle)."""
    return _role_counts(actions)


def _role_counts(actions: DataFrame, *keys: str) -> DataFrame:
    return category_roles(actions, *keys).groupBy(*keys, "category_id").agg(
        *[F.count_if(F.col("role") == role).alias(f"{role}_count") for role in ("click", "order", "pay")])


def session_category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments of each session per category: all that the
    rankings of categories and sessions need of the raw actions."""
    return _role_counts(actions, "session_id")


def category_totals(session_counts: DataFrame) -> DataFrame:
    """``category_counts`` from the counts of each session."""
    return session_counts.groupBy("category_id").agg(
        *[F.sum(c).alias(c) for c in ("click_count", "order_count", "pay_count")])


def touched_categories(actions: DataFrame) -> DataFrame:
    """Distinct categories with the sorted set of roles they appear in."""
    return (category_roles(actions).groupBy("category_id")
            .agg(F.sort_array(F.collect_set("role")).alias("roles")))


def top_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with most clicks, then orders, then payments; ties by
    id. A literal limit after a sort plans as a top-k (TakeOrderedAndProject)."""
    return counts.orderBy(F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"),
                          F.asc("category_id")).limit(n)


def top_sessions_per_category(session_counts: DataFrame, categories: DataFrame, n: int = 10) -> DataFrame:
    """For each given category, the n sessions clicking it most (ties by
    session_id), from the counts of each session. ``categories`` is a top-n
    list, so broadcasting it is bounded; the ``row_number() <= n`` filter lets
    Spark cut each group early."""
    pairs = session_counts.where(F.col("click_count") > 0).join(
        F.broadcast(categories.select("category_id")), "category_id", "left_semi")
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    return (pairs.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
            .select("category_id", "session_id", "click_count"))


def _bucket_count(col: str, lo: int, hi: int | None) -> Column:
    c = F.col(col)
    return F.count_if(c >= lo if hi is None else c.between(lo, hi))


def session_length_stats(sessions: DataFrame) -> DataFrame:
    """One row: the session count and the half-up share of sessions in each
    duration and step bucket (null when there are no sessions)."""
    counts = sessions.agg(
        F.count(F.lit(1)).alias("session_count"),
        *[_bucket_count("visit_length", lo, hi).alias(name) for name, lo, hi in DURATION_BUCKETS],
        *[_bucket_count("step_length", lo, hi).alias(name) for name, lo, hi in STEP_BUCKETS],
    )
    names = [b[0] for b in DURATION_BUCKETS + STEP_BUCKETS]
    return counts.select("session_count",
                         *[half_up_ratio(F.col(n), F.col("session_count")).alias(n) for n in names])


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Sessions starting in each (date, hour)."""
    return (sessions.groupBy(F.to_date("start_time").alias("date"),
                             F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("session_count")))


def sample_sessions(sessions: DataFrame, total: int = 1500, seed: int = 0) -> DataFrame:
    """Sample without replacement, spread over days and hours by traffic.

    ``per_day = total div days``; each (date, hour) with ``n_hour`` of the
    day's ``n_day`` sessions takes ``min(n_hour, n_hour * per_day div n_day)``
    sessions, the first ones in the order of ``md5(seed:session_id)``.

    The quotas come from a per-hour count, which has at most 24 rows per
    calendar day and is collected. No quota exceeds ``per_day``, so each task
    keeps at most that many sessions of an hour before they are ranked.
    """
    s = sessions.select("session_id", "start_time", "search_keywords", "click_category_ids",
                        F.to_date("start_time").alias("_date"), F.hour("start_time").alias("_hour"),
                        F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id"))).alias("_key"))
    hours = s.groupBy("_date", "_hour").agg(F.count(F.lit(1)).alias("n_hour")).collect()
    cols = ["session_id", "start_time", "search_keywords", "click_category_ids"]
    if not hours:
        return s.select(*cols).limit(0)
    per_date: dict = {}
    for r in hours:
        per_date[r._date] = per_date.get(r._date, 0) + r.n_hour
    per_day = int(total) // len(per_date)
    quota_rows = [(r._date, r._hour, min(r.n_hour, r.n_hour * per_day // per_date[r._date])) for r in hours]
    quotas = s.sparkSession.createDataFrame(quota_rows, "_date date, _hour int, quota long")
    w = Window.partitionBy("_date", "_hour").orderBy("_key", "session_id")
    ranked = s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_day)
    return (ranked.join(F.broadcast(quotas), ["_date", "_hour"]).where(F.col("_rn") <= F.col("quota"))
            .select(*cols))
