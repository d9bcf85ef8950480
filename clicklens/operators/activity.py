"""Shop actions and ad clicks of the same users, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_DAY = ["user_id", "date"]


def session_days(actions: DataFrame) -> DataFrame:
    """Actions per user, date and session. Rows whose date doesn't read as
    yyyy-MM-dd are left out."""
    day = F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("date").try_cast("date"))
    return (actions.select("user_id", day.alias("date"), "session_id").where(F.col("date").isNotNull())
            .groupBy(*USER_DAY, "session_id").agg(F.count("*").alias("actions")))


def ad_days(clicks: DataFrame) -> DataFrame:
    """Clicks per user, date and ad."""
    return clicks.groupBy(*USER_DAY, "ad_id").agg(F.count("*").alias("ad_clicks"))


def user_activity(sessions: DataFrame, ads: DataFrame, how: str = "outer") -> DataFrame:
    """Daily totals per user of ``session_days`` and ``ad_days``. With
    ``outer``, the columns of a side without rows are null; with ``inner``,
    both sides are there. Where both tables are stored divided by user and
    date, neither the totals nor the join move a row."""
    shop = sessions.groupBy(*USER_DAY).agg(F.sum("actions").alias("actions"), F.count("session_id").alias("sessions"))
    seen = ads.groupBy(*USER_DAY).agg(F.sum("ad_clicks").alias("ad_clicks"), F.count("ad_id").alias("ads"))
    return shop.join(seen.hint("merge"), USER_DAY, how).select(*USER_DAY, "actions", "sessions", "ad_clicks", "ads")
