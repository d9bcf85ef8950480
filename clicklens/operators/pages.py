"""Page flows: direct page-to-page moves within sessions and step-by-step
conversion along a target flow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.parsing import action_ts, half_up_ratio
from clicklens.operators.ranking import consecutive_pairs, global_rank
from clicklens.operators.sessions import in_date_range

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def page_views(actions: DataFrame, start_date: str | None = None,
               end_date: str | None = None) -> DataFrame:
    """Actions in range with a page and a parseable time (repeats kept)."""
    a = in_date_range(actions, start_date, end_date)
    return (a.select("session_id", "page_id", action_ts("action_time").alias("ts"))
            .where(F.col("page_id").isNotNull() & F.col("ts").isNotNull()))


def page_moves(views: DataFrame) -> DataFrame:
    """Each two directly consecutive views of a session as (from_page,
    to_page); order is time, then page id. Views are dealt by session and
    hour, so a session with a very large share of all views still spreads over
    many tasks."""
    pairs = consecutive_pairs(views, "session_id", ["ts", "page_id"], "page_id", "to_page", F.date_trunc("hour", "ts"))
    return pairs.select(F.col("page_id").alias("from_page"), "to_page")


def flow_pairs(flow: Sequence[int]) -> list[tuple[int, int]]:
    return [(int(a), int(b)) for a, b in zip(flow[:-1], flow[1:])]


def _pair_predicate(pairs: Sequence[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for a, b in dict.fromkeys(pairs):
        cond = cond | ((F.col("from_page") == a) & (F.col("to_page") == b))
    return cond


def page_transitions(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW,
                     start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Occurrences of each direct move that is also an adjacent pair of the
    flow. The flow is a short parameter, so the pair test is a literal
    predicate evaluated before the aggregation."""
    pairs = flow_pairs(flow)
    moves = page_moves(page_views(actions, start_date, end_date)).where(_pair_predicate(pairs))
    return moves.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("pv"))


def page_conversion(spark: SparkSession, actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW,
                    start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """One row per step of the flow: its pv (0 when the pair never occurs)
    and the half-up rate, pv over the start page's views for step 1 and over
    the previous step's pv after that (null when the denominator is 0)."""
    flow = [int(p) for p in flow]
    if len(flow) < 2:
        return spark.createDataFrame([], "step int, from_page bigint, to_page bigint, pv bigint, rate double")
    steps = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(a).cast("long").alias("from_page"),
                 F.lit(b).cast("long").alias("to_page"))
        for i, (a, b) in enumerate(flow_pairs(flow))])))
    views = page_views(actions, start_date, end_date)
    pairs = flow_pairs(flow)
    pv = (page_moves(views).where(_pair_predicate(pairs))
          .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("pv")))
    start_views = views.where(F.col("page_id") == flow[0]).agg(F.count(F.lit(1)).alias("start_views"))
    # steps, pv and start_views hold at most len(flow) rows each.
    joined = (F.broadcast(steps).join(F.broadcast(pv), ["from_page", "to_page"], "left")
              .crossJoin(F.broadcast(start_views))
              .withColumn("pv", F.coalesce(F.col("pv"), F.lit(0)).cast("long")))
    w = Window.orderBy("step")
    den = F.when(F.col("step") == 1, F.col("start_views")).otherwise(F.lag("pv").over(w))
    return joined.select("step", "from_page", "to_page", "pv",
                         half_up_ratio(F.col("pv"), den).alias("rate"))


def collect_session_pages(actions: DataFrame) -> DataFrame:
    """Each session's pages in time order (equal times by page id), repeats kept."""
    v = page_views(actions)
    ordered = F.sort_array(F.collect_list(F.struct("ts", "page_id")))
    return v.groupBy("session_id").agg(F.transform(ordered, lambda s: s["page_id"]).alias("pages"))


def actions_per_page(actions: DataFrame) -> DataFrame:
    """Rows and distinct sessions per page id (null is its own page)."""
    return actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("action_count"),
                                          F.count_distinct("session_id").alias("session_count"))


def session_pages_long(actions: DataFrame) -> DataFrame:
    """Each session's page views as (session_id, position, page_id) rows in
    time order (equal times by page id): the long form of
    ``collect_session_pages``. Positions come from a global range sort and
    each session's first position (a partial aggregate), so a very long
    session never has to fit in one array or one task."""
    ranked = global_rank(page_views(actions), [F.asc("session_id"), F.asc("ts"), F.asc("page_id")], "_gpos")
    starts = ranked.groupBy("session_id").agg(F.min("_gpos").alias("_start"))
    return ranked.join(starts, "session_id").select(
        "session_id", (F.col("_gpos") - F.col("_start") + 1).cast("int").alias("position"), "page_id")
