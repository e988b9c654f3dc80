"""Cohort summaries and conversion rates over the per-user conversion table.

"Converted" has three meanings, chosen by `week_lag`: 0 is a first load in the
registration week (the stored weekly report), 1 in the following week (the
headline metric) and None any load at all (the channel analysis). Rates are
fractions in DataFrames, computed in one aggregation each; a zero denominator
gives NULL. Recent cohorts whose next week has not ended stay in every
denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onramp.functions import week_label, week_monday
from onramp.operators.conversion import KEY, converted


def percent(numerator: Column, denominator: Column) -> Column:
    """Whole-number percent: divide, then scale by 100, then round half up.

    The order matters: 23 of 40 gives 57 this way. NULL for a 0 denominator.
    """
    return F.round(F.try_divide(numerator, denominator) * F.lit(100)).cast("int")


def cohort_summary(
    users: DataFrame,
    week_lag: int | None = 0,
    week_year: str = "calendar",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Per registration week (and `by` columns): total_registered (users with
    a non-NULL id), total_converted and the whole-number conversion_rate.

    The NULL-id user is grouped under its label but counted in neither total,
    so a label it holds alone reads 0, 0, NULL. Sorted by label, NULL first.
    """
    label = week_label("rt", week_year).alias("registration_week")
    grouped = users.groupBy(label, *by).agg(
        F.count(KEY).alias("total_registered"),
        F.count(F.when(converted(week_lag) & F.col(KEY).isNotNull(), 1)).alias("total_converted"),
    )
    out = grouped.select(
        "registration_week",
        *by,
        "total_registered",
        "total_converted",
        percent(F.col("total_converted"), F.col("total_registered")).alias("conversion_rate"),
    )
    return out.orderBy(F.col("registration_week").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in by])


def conversion_rate(users: DataFrame, week_lag: int | None = 1, converted_name: str = "converted") -> DataFrame:
    """One row: users (all rows, the NULL-id user included), the converted
    count and rate = converted / users (NULL when there are no users)."""
    return users.agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(converted(week_lag), 1)).alias(converted_name),
    ).withColumn("rate", F.try_divide(F.col(converted_name), F.col("users")))


def ever_loaded_rate(users: DataFrame) -> DataFrame:
    """users, loaded (any first load, even before registering) and rate."""
    return conversion_rate(users, None, "loaded")


def same_week_conversion_rate(users: DataFrame) -> DataFrame:
    return conversion_rate(users, 0, "converted")


def next_week_conversion_metric(users: DataFrame) -> DataFrame:
    """The headline: users, next_week_users, conversion_rate and metric_text.

    metric_text is 'Metric: <rate x 100 rounded half up to 2 places>%', e.g.
    'Metric: 50.0%' or 'Metric: 3.13%'; NULL when the rate is NULL.
    """
    base = conversion_rate(users, 1, "next_week_users").withColumnRenamed("rate", "conversion_rate")
    pct = F.round(F.col("conversion_rate") * F.lit(100), 2).cast("string")
    return base.withColumn("metric_text", F.concat(F.lit("Metric: "), pct, F.lit("%")))


def _share(count_col: str, frame: DataFrame) -> Column:
    """count_col over its total across all rows of `frame`.

    The total is a one-row scalar subquery, so no window moves every group to
    one task and nothing is cross-joined.
    """
    total = frame.agg(F.sum(count_col)).scalar()
    return F.try_divide(F.col(count_col), total)


def channel_share(users: DataFrame) -> DataFrame:
    """Each channel's users and share of all users; NULL is a channel."""
    grouped = users.groupBy("channel").agg(F.count(F.lit(1)).alias("users"))
    return grouped.withColumn("share", _share("users", grouped))


def conversion_by_channel(users: DataFrame) -> DataFrame:
    """Per channel: users, loaded (ever) and rate = loaded / users."""
    return users.groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"), F.count("at").alias("loaded")
    ).withColumn("rate", F.try_divide(F.col("loaded"), F.col("users")))


def channel_conversion_breakdown(users: DataFrame) -> DataFrame:
    """Per channel: users, share, and the ever, same-week and next-week rates."""
    grouped = users.groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("at").alias("_ever"),
        F.count(F.when(converted(0), 1)).alias("_same"),
        F.count(F.when(converted(1), 1)).alias("_next"),
    )
    return grouped.select(
        "channel",
        "users",
        _share("users", grouped).alias("share"),
        F.try_divide(F.col("_ever"), F.col("users")).alias("ever_rate"),
        F.try_divide(F.col("_same"), F.col("users")).alias("same_week_rate"),
        F.try_divide(F.col("_next"), F.col("users")).alias("next_week_rate"),
    )


def distinct_channels(users: DataFrame) -> DataFrame:
    """Channels present among deduplicated users, NULL included."""
    return users.select("channel").distinct()


def cohort_lag_matrix(users: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Users per registration week and week_diff (NULL = never or no rt)."""
    return (
        users.where(F.col(KEY).isNotNull())
        .groupBy(week_label("rt", week_year).alias("registration_week"), "week_diff")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def cohort_retention_any_load(users: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Weekly retention: per signup-week cohort (UTC Monday) and week lag >= 0,
    the distinct users with any load in that week over the cohort size.

    Loads are first reduced to distinct (user, load week) pairs, which bounds a
    very active user by the number of weeks before anything is joined.
    """
    cohort = users.where(F.col(KEY).isNotNull() & F.col("rt").isNotNull()).select(
        KEY, week_monday("rt").alias("cohort_monday")
    )
    sizes = cohort.groupBy("cohort_monday").agg(F.count(F.lit(1)).alias("cohort_users"))
    load_weeks = (
        app_loads.where(F.col(KEY).isNotNull() & F.col("time").isNotNull())
        .select(KEY, week_monday("time").alias("load_monday"))
        .distinct()
    )
    lagged = cohort.join(load_weeks, KEY).select(
        "cohort_monday", (F.datediff("load_monday", "cohort_monday") / 7).cast("int").alias("week_lag")
    )
    active = lagged.where(F.col("week_lag") >= 0).groupBy("cohort_monday", "week_lag").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    return active.join(sizes, "cohort_monday").select(
        "cohort_monday",
        "week_lag",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def first_load_device_share(users: DataFrame, app_loads: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Per registration week, users by the device of their first load row.

    Only users with a non-NULL id and a load count. share is users over all
    such users of that week.
    """
    from onramp.operators.firsts import first_per_user

    first = first_per_user(
        app_loads.where(F.col(KEY).isNotNull() & F.col("time").isNotNull()), ("device_type",), prereduce=True
    ).select(KEY, "device_type")
    labelled = users.where(F.col(KEY).isNotNull()).select(
        KEY, week_label("rt", week_year).alias("registration_week")
    )
    counts = labelled.join(first, KEY).groupBy("registration_week", "device_type").agg(
        F.count(F.lit(1)).alias("users")
    )
    week_total = F.sum("users").over(Window.partitionBy("registration_week"))
    return counts.withColumn("share", F.col("users") / week_total)


def weekly_conversion_after_signup(users: DataFrame, app_loads: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Per registration week: users, those whose first load at or after
    signing up falls in the signup week, and the whole percent. Loads before
    registering (guest use) are ignored, unlike the stored report."""
    from onramp.operators.conversion import first_load_after_signup

    after = first_load_after_signup(users, app_loads).drop("week_diff").withColumnRenamed("week_diff_after", "week_diff")
    return cohort_summary(after.drop("at").withColumnRenamed("at_after", "at"), 0, week_year)


def conversion_by_normalized_channel(users: DataFrame) -> DataFrame:
    """channel_conversion_breakdown with channels folded by case and blanks,
    so 'Invite', ' invite' and 'invite' form one segment."""
    from onramp.operators.audit import normalize_label

    return channel_conversion_breakdown(users.withColumn("channel", normalize_label("channel")))


def weekly_next_week_with_completeness(users: DataFrame, data_end: Column) -> DataFrame:
    """The next-week summary plus `next_week_ended`: whether the week after
    every cohort Monday under the label has fully passed (UTC) by `data_end`, the
    time up to which events are known. Unfinished cohorts can then be left out of
    rates instead of lowering them. The NULL label never ends."""
    from onramp.functions import utc_date

    summary = cohort_summary(users, week_lag=1)
    last_monday = users.groupBy(week_label("rt").alias("_week")).agg(F.max(week_monday("rt")).alias("_monday"))
    joined = summary.join(last_monday, summary["registration_week"].eqNullSafe(last_monday["_week"]), "left")
    ended = F.date_add(F.col("_monday"), 14) <= utc_date(data_end)
    return joined.select(
        "registration_week",
        "total_registered",
        "total_converted",
        "conversion_rate",
        F.coalesce(ended, F.lit(False)).alias("next_week_ended"),
    ).orderBy(F.col("registration_week").asc_nulls_first())
