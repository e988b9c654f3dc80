"""How users stay active over time: weekly growth accounting and load sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onramp.functions import utc_date, week_monday

KEY = "initiator_id"
MICROS_PER_MINUTE = 60_000_000


def _timed(app_loads: DataFrame) -> DataFrame:
    return app_loads.where(F.col(KEY).isNotNull() & F.col("time").isNotNull())


def weekly_growth_accounting(app_loads: DataFrame) -> DataFrame:
    """Per week (UTC Monday): active users, split into new, retained from the week
    before and returned after a break, and the users lost since the week before.

    Loads are reduced to distinct (user, week) pairs first, so a very active
    user brings one row per week. Weeks without active users appear only where
    they follow a week that had some.
    """
    weeks = _timed(app_loads).select(KEY, week_monday("time").alias("week")).distinct()
    by_user = Window.partitionBy(KEY).orderBy("week")
    seen = weeks.select("week", F.lag("week").over(by_user).alias("before"), F.lead("week").over(by_user).alias("after"))
    following = F.date_add("week", 7)
    kind = (
        F.when(F.col("before").isNull(), "new_users")
        .when(F.date_add("before", 7) == F.col("week"), "retained")
        .otherwise("returned")
    )
    here = F.struct(F.col("week").alias("week_monday"), kind.alias("kind"))
    gone = F.when(~F.col("after").eqNullSafe(following), F.struct(following.alias("week_monday"), F.lit("lost").alias("kind")))
    moves = seen.select(F.explode(F.array_compact(F.array(here, gone))).alias("m")).select("m.*")

    def count(*kinds: str) -> F.Column:
        return F.count(F.when(F.col("kind").isin(*kinds), 1))

    last = _timed(app_loads).agg(F.max(week_monday("time"))).scalar()
    return (
        moves.groupBy("week_monday")
        .agg(
            count("new_users", "retained", "returned").alias("active"),
            *[count(k).alias(k) for k in ("new_users", "retained", "returned", "lost")],
        )
        .where(F.col("week_monday") <= last)
    )


def _joined(spans: DataFrame, keys: list[str], gap_micros: int) -> DataFrame:
    """Spans (first, last, loads) of the same keys, those at most the gap apart made one."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_micros, F.lit(True))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("session", F.sum("apart").over(in_order))
    return numbered.groupBy(*keys, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("loads").alias("loads")).drop("session")


def load_session_counts(app_loads: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user: loads, sessions and the longest session in minutes.

    A load at most `gap_minutes` after the one before it belongs to the same
    session. Sessions are built within each UTC day first and joined across
    days afterwards: the loads of a monitoring account are spread over its days,
    and what is left of a day is bounded by the gap.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    times = _timed(app_loads).groupBy(KEY, "time").agg(F.count("*").alias("loads"))
    micros = F.unix_micros("time")
    spans = times.select(KEY, utc_date("time").alias("day"), micros.alias("first"), micros.alias("last"), "loads")
    sessions = _joined(_joined(spans, [KEY, "day"], gap), [KEY], gap)
    return sessions.groupBy(KEY).agg(
        F.sum("loads").alias("loads"),
        F.count("*").alias("sessions"),
        (F.max(F.col("last") - F.col("first")) / MICROS_PER_MINUTE).alias("longest_minutes"),
    )
