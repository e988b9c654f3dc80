"""Pairing each user's first registration with their first app load.

`rt` is the earliest registration time and `at` the earliest app-load time of
the same user at any date, even before registering, so a load in an earlier
week gives a negative gap and hides later loads. The NULL-id user keeps its
row but never has a load. `week_diff` counts Monday (UTC) boundaries between
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.functions import week_gap, week_label
from onramp.operators.firsts import first_per_user

KEY = "initiator_id"


def user_conversions(
    registrations: DataFrame, app_loads: DataFrame, with_channel: bool = False
) -> DataFrame:
    """One row per registered user: initiator_id, [channel,] rt, at, week_diff.

    Both sides are reduced to one row per user before the join, so the join is
    one-to-one and reuses the aggregations' partitioning by user; a very active
    user costs one row per map task, not a hot join key. Loads with a NULL id
    or time are dropped at the scan, since they can never be a first load.
    """
    attrs = ("channel",) if with_channel else ()
    regs = first_per_user(registrations.select(KEY, "time", *attrs), attrs, time_alias="rt")
    loads = (
        app_loads.where(F.col(KEY).isNotNull() & F.col("time").isNotNull())
        .groupBy(KEY)
        .agg(F.min("time").alias("at"))
    )
    paired = regs.join(loads, KEY, "left")
    return paired.select(KEY, *attrs, "rt", "at", week_gap("at", "rt").alias("week_diff"))


def converted(week_lag: int | None) -> F.Column:
    """Test for a converted user: first load exactly `week_lag` calendar weeks
    after the registration week, or any load at all when `week_lag` is None.
    NULL gaps are never converted."""
    if week_lag is None:
        return F.col("at").isNotNull()
    return F.coalesce(F.col("week_diff") == F.lit(week_lag), F.lit(False))


def label_conversions(users: DataFrame, week_lag: int | None = 0, week_year: str = "calendar") -> DataFrame:
    """Adds registration_week (see `week_label`) and the 0/1 `is_converted`."""
    return users.withColumns(
        {
            "registration_week": week_label("rt", week_year),
            "is_converted": converted(week_lag).cast("int"),
        }
    )


def filter_user_segment(users: DataFrame, channel: str | None, loaded: bool | None = None) -> DataFrame:
    """Users of one channel (exact match; None selects the NULL channel),
    optionally only those who loaded (True) or never loaded (False)."""
    cond = F.col("channel").eqNullSafe(F.lit(channel))
    if loaded is True:
        cond = cond & F.col("at").isNotNull()
    elif loaded is False:
        cond = cond & F.col("at").isNull()
    return users.where(cond)


def users_at_week_lag(users: DataFrame, k: int = 1) -> DataFrame:
    """Users whose first load came exactly k calendar weeks after registering."""
    return users.where(F.col("week_diff") == F.lit(k)).select(KEY, "rt", "at", "week_diff")


def negative_gap_users(users: DataFrame) -> DataFrame:
    """Users whose first load came in a calendar week before registering."""
    return users.where(F.col("week_diff") < 0).select(KEY, "rt", "at", "week_diff")


def first_load_after_signup(users: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Adds `at_after`, the first load at or after rt, and `week_diff_after`.

    Loads are reduced to each user's first and last load per UTC day. A later
    day contributes its first load; the signup day decides by itself unless it
    has loads both before and after signup. Only those (user, day) pairs look
    at raw loads; adaptive execution picks the join.
    """
    from onramp.functions import utc_date

    loads = app_loads.where(F.col(KEY).isNotNull() & F.col("time").isNotNull()).select(
        KEY, "time", utc_date("time").alias("day")
    )
    signups = users.where(F.col(KEY).isNotNull() & F.col("rt").isNotNull()).select(
        KEY, "rt", utc_date("rt").alias("rt_day")
    )
    daily = loads.groupBy(KEY, "day").agg(F.min("time").alias("day_first"), F.max("time").alias("day_last"))
    joined = daily.join(signups, KEY)
    later = joined.where(F.col("day") > F.col("rt_day")).groupBy(KEY).agg(F.min("day_first").alias("later_first"))
    same = joined.where(F.col("day") == F.col("rt_day"))
    direct = same.where(F.col("day_first") >= F.col("rt")).select(KEY, F.col("day_first").alias("same_first"))
    lookups = same.where((F.col("day_first") < F.col("rt")) & (F.col("day_last") >= F.col("rt"))).select(
        KEY, "day", "rt"
    )
    raw = (
        loads.join(lookups, [KEY, "day"])
        .where(F.col("time") >= F.col("rt"))
        .groupBy(KEY)
        .agg(F.min("time").alias("same_first"))
    )
    same_first = direct.unionByName(raw)
    firsts = later.join(same_first, KEY, "full_outer").select(
        KEY, F.least("same_first", "later_first").alias("at_after")
    )
    out = users.join(firsts, KEY, "left")
    return out.withColumn("week_diff_after", week_gap("at_after", "rt"))
