"""Audits of the stored registration and app-load tables.

Duplicate and key audits, row reconciliation, data-quality profiles, per-day
volumes, day-label and week-label checks, and per-user drill-downs. Every
audit aggregates before it joins, so a user holding a large share of all rows
is collapsed map-side and never becomes a hot join or shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onramp.functions import day_label, utc_date, week_label
from onramp.sources.schemas import APP_LOADS, REGISTRATIONS

KEY = "initiator_id"
# Rows that one task groups by all of their columns; bounds its memory.
ROWS_PER_TASK = 500_000


def tagged_union(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Both stored tables in one frame: table_name, event, time, initiator_id,
    channel, device_type, derived_tstamp_day (the other table's attribute NULL)."""
    regs = registrations.select(
        F.lit(REGISTRATIONS).alias("table_name"), "event", "time", KEY, "channel",
        F.lit(None).cast("string").alias("device_type"), "derived_tstamp_day",
    )
    loads = app_loads.select(
        F.lit(APP_LOADS).alias("table_name"), "event", "time", KEY,
        F.lit(None).cast("string").alias("channel"), "device_type", "derived_tstamp_day",
    )
    return regs.unionByName(loads)


def duplicate_registrations(registrations: DataFrame) -> DataFrame:
    """Non-NULL ids with more than one registration row, and their row count."""
    return (
        registrations.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def _distinct_ids_null_as_one(col: str = KEY) -> F.Column:
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("long"))


def registration_key_audit(registrations: DataFrame) -> DataFrame:
    """One row: rows and distinct_ids (NULL counting as one id when present)."""
    return registrations.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(_distinct_ids_null_as_one(), F.lit(0)).alias("distinct_ids"),
    )


def stage_row_counts(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Rows of each stage: stored registrations, stored app loads and users of
    the per-user conversion table (distinct registration ids, NULL as one)."""
    regs = registrations.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(REGISTRATIONS).alias("stage"), "rows")
    loads = app_loads.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(APP_LOADS).alias("stage"), "rows")
    users = registrations.agg(F.coalesce(_distinct_ids_null_as_one(), F.lit(0)).alias("rows")).select(
        F.lit("user_conversions").alias("stage"), "rows"
    )
    return regs.unionByName(loads).unionByName(users)


def table_quality_profile(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Per stored table: rows, NULL ids and times, distinct ids, repeated rows,
    rows whose day label is not the UTC date of their time, NULL attributes.

    Exact repeats are counted by first grouping identical rows (NULL equal to
    NULL); the profile then aggregates those groups. Few rows are identical, so
    a task's memory follows its rows: they are counted first and dealt out to
    as many tasks as they need.
    """
    tables = tagged_union(registrations, app_loads)
    tasks = max(tables.sparkSession.sparkContext.defaultParallelism, -(-tables.count() // ROWS_PER_TASK))
    tables = tables.repartition(tasks, *tables.columns)
    attr = F.when(F.col("table_name") == REGISTRATIONS, F.col("channel")).otherwise(F.col("device_type"))
    groups = tables.groupBy(*tables.columns).agg(F.count(F.lit(1)).alias("n"))
    mislabelled = (
        F.col("time").isNotNull()
        & F.col("derived_tstamp_day").isNotNull()
        & (F.col("derived_tstamp_day") != day_label("time"))
    )
    return groups.groupBy("table_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
        F.coalesce(F.sum(F.when(F.col("time").isNull(), F.col("n"))), F.lit(0)).alias("null_times"),
        F.count_distinct(KEY).alias("distinct_ids"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(mislabelled, F.col("n"))), F.lit(0)).alias("mislabelled_days"),
        F.coalesce(F.sum(F.when(attr.isNull(), F.col("n"))), F.lit(0)).alias("null_attributes"),
    )


def daily_event_volume(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL users per table and stored day label."""
    return (
        tagged_union(registrations, app_loads)
        .groupBy("table_name", "derived_tstamp_day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("users"))
    )


def day_label_mismatch(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Rows whose stored day label differs from the UTC date of their time."""
    t = tagged_union(registrations, app_loads)
    t = t.where(F.col("time").isNotNull() & F.col("derived_tstamp_day").isNotNull()).withColumn(
        "utc_day", day_label("time")
    )
    return (
        t.where(F.col("derived_tstamp_day") != F.col("utc_day"))
        .groupBy("table_name", "derived_tstamp_day", "utc_day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def week_label_conflicts(registrations: DataFrame) -> DataFrame:
    """Registration rows whose calendar-year week label differs from the ISO
    year-week label (around New Year), per pair of labels."""
    labelled = registrations.where(F.col("time").isNotNull()).select(
        KEY,
        week_label("time", "calendar").alias("calendar_label"),
        week_label("time", "iso").alias("iso_label"),
    )
    return (
        labelled.where(F.col("calendar_label") != F.col("iso_label"))
        .groupBy("calendar_label", "iso_label")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("users"))
    )


def normalize_label(c: F.Column | str) -> F.Column:
    """Lower-cased, with surrounding white space (Unicode) removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def channel_spelling_variants(registrations: DataFrame) -> DataFrame:
    """Raw channel values grouped by their case- and blank-folded form."""
    return (
        registrations.where(F.col("channel").isNotNull())
        .groupBy(normalize_label("channel").alias("normalized"))
        .agg(
            F.count_distinct("channel").alias("variants"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(KEY).alias("users"),
        )
    )


def registration_channel_conflicts(registrations: DataFrame) -> DataFrame:
    """Users whose registration rows disagree on the channel (NULL counts as a
    value): rows, the sorted distinct non-NULL channels and a NULL flag.

    collect_set holds distinct channel values only, deduplicated map-side, so
    a user with very many rows still carries a handful of values.
    """
    per_user = (
        registrations.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("channel")).alias("channels"),
            F.bool_or(F.col("channel").isNull()).alias("has_null_channel"),
        )
    )
    values = F.size("channels") + F.col("has_null_channel").cast("int")
    return per_user.where(values > 1)


def loads_without_registration(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """Loading users with no registration row: loads, first and last load."""
    per_user = (
        app_loads.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("time").alias("first_load"),
            F.max("time").alias("last_load"),
        )
    )
    registered = registrations.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return per_user.join(registered, KEY, "left_anti")


def loads_per_user(app_loads: DataFrame) -> DataFrame:
    """App-load rows per non-NULL id, repeats included: initiator_id, loads."""
    return app_loads.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("loads"))


def load_frequency_distribution(app_loads: DataFrame) -> DataFrame:
    """How many users have each number of app loads."""
    return loads_per_user(app_loads).groupBy("loads").agg(F.count(F.lit(1)).alias("users"))


def top_app_loaders(app_loads: DataFrame, n: int = 10) -> DataFrame:
    """The n users with most loads (ties by id), their rank and share of all
    app-load rows (NULL ids in the denominator). The ordered limit keeps n rows
    per task, so no task sees more than n candidates from another."""
    total = app_loads.agg(F.count(F.lit(1))).scalar()
    top = loads_per_user(app_loads).orderBy(F.col("loads").desc(), F.col(KEY).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("loads").desc(), F.col(KEY).asc()))
    return top.select(rank.alias("rank"), KEY, "loads", F.try_divide(F.col("loads"), total).alias("share"))


def user_activity_summary(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """One profile row per known non-NULL id of either table.

    Devices and days are told apart one after the other, since counting both at
    once would hold every load several times. What they and the registrations
    tell of a user is then added up.
    """
    loads = app_loads.where(F.col(KEY).isNotNull())
    by_device = loads.groupBy(KEY, "device_type").agg(
        F.count(F.lit(1)).alias("loads"), F.min("time").alias("first_load"), F.max("time").alias("last_load")
    )
    days = loads.select(KEY, utc_date("time").alias("day")).distinct()
    known = registrations.where(F.col(KEY).isNotNull())
    parts = (
        known.select(KEY, F.lit(1).alias("registrations"), F.col("time").alias("first_registration"))
        .unionByName(by_device.withColumn("devices", F.col("device_type").isNotNull().cast("int")).drop("device_type"), allowMissingColumns=True)
        .unionByName(days.select(KEY, F.col("day").isNotNull().cast("int").alias("active_days")), allowMissingColumns=True)
    )

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0)).alias(column)

    return parts.groupBy(KEY).agg(
        total("registrations"),
        total("loads"),
        F.min("first_registration").alias("first_registration"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        total("active_days"),
        total("devices"),
    )


def user_event_history(registrations: DataFrame, app_loads: DataFrame, uid: int) -> DataFrame:
    """Every stored row of one user; the id test is pushed to both scans."""
    match = F.col(KEY) == F.lit(uid).cast("bigint")
    return tagged_union(registrations.where(match), app_loads.where(match))


def preview_events(app_loads: DataFrame, n: int = 20) -> DataFrame:
    """The first n app loads in a fixed total order (time, id, device, day;
    NULLs last), so the preview is the same on every run."""
    order = [F.col(c).asc_nulls_last() for c in ("time", KEY, "device_type", "derived_tstamp_day")]
    return app_loads.orderBy(*order).limit(n)
