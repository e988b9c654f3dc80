"""Runnable jobs over a data folder.

Each function takes a SparkSession and a folder holding the project's Parquet
tables (`user_registration`, `app_loaded`, `event_lines`, `event_files`, one
`<name>.parquet` each) and returns the job's result as a lazy DataFrame. Jobs
that store tables write them to a new folder under the session's
spark.checkpoint.dir and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.operators import activity, approx, audit, conversion, firsts, lines, metrics, stats, survival
from onramp.operators import attribution, overlap, paths, propensity, restatements, volume
from onramp.operators.split import app_loads_of, split_events
from onramp.plans import incremental, uniques
from onramp.plans.report import report_stored_tables, run_weekly_report
from onramp.sources import tables
from onramp.sources.schemas import APP_LOADED, APP_LOADS, REGISTRATIONS, USER_REGISTRATION
from onramp.sources.writers import registrations_to_json as _to_json
from onramp.sources.writers import scratch_dir, write_day_table

log = logging.getLogger("onramp.jobs")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_registrations(spark, _path(data_dir, "user_registration"))


def app_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_app_loads(spark, _path(data_dir, "app_loaded"))


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_event_lines(spark, _path(data_dir, "event_lines"))


def event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_event_files(spark, _path(data_dir, "event_files"))


def _data_end(spark: SparkSession, data_dir: str) -> Column:
    """Time of the last stored event, leaving out clocks ahead of the last delivery."""
    delivered = event_files(spark, data_dir).agg(F.max("delivered_at")).scalar()
    times = registrations(spark, data_dir).select("time").unionByName(app_loads(spark, data_dir).select("time"))
    return times.where(F.col("time") <= delivered).agg(F.max("time")).scalar()


def users(spark: SparkSession, data_dir: str, with_channel: bool = False) -> DataFrame:
    """The per-user conversion table of the stored tables."""
    return conversion.user_conversions(registrations(spark, data_dir), app_loads(spark, data_dir), with_channel)


# ---- per-user tables and segments -------------------------------------------------


def user_conversions_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return users(spark, data_dir, with_channel=True)


def first_events_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return firsts.first_events_with_day(registrations(spark, data_dir), app_loads(spark, data_dir))


def filter_user_segment(spark: SparkSession, data_dir: str, channel: str | None = "invite", loaded: bool | None = True) -> DataFrame:
    return conversion.filter_user_segment(users(spark, data_dir, True), channel, loaded)


def users_at_week_lag(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return conversion.users_at_week_lag(users(spark, data_dir), k)


def negative_gap_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.negative_gap_users(users(spark, data_dir))


# ---- weekly reports and rates -----------------------------------------------------


def weekly_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes weekly_summary, logs the next-week metric, returns the summary."""
    out = scratch_dir(spark, "weekly_conversion_report")
    summary, _ = run_weekly_report(spark, registrations(spark, data_dir), app_loads(spark, data_dir), f"{out}/weekly_summary")
    return summary


def weekly_next_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cohort_summary(users(spark, data_dir), week_lag=1)


def weekly_conversion_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cohort_summary(users(spark, data_dir), week_lag=0, week_year="iso")


def weekly_summary_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cohort_summary(users(spark, data_dir, True), week_lag=0, by=("channel",))


def next_week_conversion_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline row; its text is also printed to the job's log."""
    metric = metrics.next_week_conversion_metric(users(spark, data_dir))
    row = metric.first()
    log.info("%s", row["metric_text"])
    print(row["metric_text"])
    return spark.createDataFrame([row], metric.schema)


def same_week_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.same_week_conversion_rate(users(spark, data_dir))


def ever_loaded_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ever_loaded_rate(users(spark, data_dir))


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.channel_share(users(spark, data_dir, True))


def conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.conversion_by_channel(users(spark, data_dir, True))


def channel_conversion_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.channel_conversion_breakdown(users(spark, data_dir, True))


def distinct_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.distinct_channels(users(spark, data_dir, True))


def cohort_lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cohort_lag_matrix(users(spark, data_dir))


def cohort_retention_any_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cohort_retention_any_load(users(spark, data_dir), app_loads(spark, data_dir))


def first_load_device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.first_load_device_share(users(spark, data_dir), app_loads(spark, data_dir))


def time_to_first_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.time_to_first_load_quantiles(users(spark, data_dir))


def first_load_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.first_load_survival_curve(users(spark, data_dir), app_loads(spark, data_dir))


def channel_conversion_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.channel_conversion_significance(users(spark, data_dir, True))


def conversion_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user scores of the fitted model; the held-out AUC is logged."""
    regs, loads = registrations(spark, data_dir), app_loads(spark, data_dir)
    scores, auc = propensity.conversion_propensity_model(regs, loads, _data_end(spark, data_dir))
    log.info("propensity model held-out ROC AUC: %s", auc)
    return scores


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returned and lost users of each week."""
    return activity.weekly_growth_accounting(app_loads(spark, data_dir))


def load_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user, with gaps of up to 30 minutes."""
    return activity.load_session_counts(app_loads(spark, data_dir))


# ---- audits of the stored tables --------------------------------------------------


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_registrations(registrations(spark, data_dir))


def registration_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.registration_key_audit(registrations(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.stage_row_counts(registrations(spark, data_dir), app_loads(spark, data_dir))


def table_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_quality_profile(registrations(spark, data_dir), app_loads(spark, data_dir))


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.daily_event_volume(registrations(spark, data_dir), app_loads(spark, data_dir))


def day_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.day_label_mismatch(registrations(spark, data_dir), app_loads(spark, data_dir))


def week_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.week_label_conflicts(registrations(spark, data_dir))


def channel_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.channel_spelling_variants(registrations(spark, data_dir))


def registration_channel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.registration_channel_conflicts(registrations(spark, data_dir))


def loads_without_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.loads_without_registration(registrations(spark, data_dir), app_loads(spark, data_dir))


def load_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.load_frequency_distribution(app_loads(spark, data_dir))


def top_app_loaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.top_app_loaders(app_loads(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.user_activity_summary(registrations(spark, data_dir), app_loads(spark, data_dir))


def user_event_history(spark: SparkSession, data_dir: str, uid: int | None = None) -> DataFrame:
    """All stored rows of one user; by default the id with most app loads."""
    if uid is None:
        uid = audit.top_app_loaders(app_loads(spark, data_dir), 1).first()["initiator_id"]
    return audit.user_event_history(registrations(spark, data_dir), app_loads(spark, data_dir), uid)


def preview_events(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return audit.preview_events(app_loads(spark, data_dir), n)


def weekly_registered_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.weekly_registered_users_approx(registrations(spark, data_dir))


def daily_active_loaders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.daily_active_loaders_approx(app_loads(spark, data_dir))


def top_app_loaders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_app_loaders_approx(app_loads(spark, data_dir))


# ---- storage ---------------------------------------------------------------------


def registrations_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _to_json(registrations(spark, data_dir))


def day_partition_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores both tables partitioned by day and reads them back."""
    out = scratch_dir(spark, "day_partition_round_trip")
    write_day_table(registrations(spark, data_dir), f"{out}/user_registration")
    write_day_table(app_loads(spark, data_dir), f"{out}/app_loaded")
    regs = tables.read_table(spark, f"{out}/user_registration", USER_REGISTRATION)
    loads = tables.read_table(spark, f"{out}/app_loaded", APP_LOADED)
    return audit.tagged_union(regs, loads)


# ---- raw deliveries ----------------------------------------------------------------


def split_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the delivered lines into the two day tables; returns their rows."""
    out = scratch_dir(spark, "split_events_by_day")
    incremental.split_deliveries(event_lines(spark, data_dir), out)
    regs, loads = incremental.read_split_tables(spark, out)
    return audit.tagged_union(regs, loads)


def split_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the delivered lines into stored tables, then reports weekly
    conversion from those tables alone."""
    out = scratch_dir(spark, "split_then_report")
    paths = incremental.split_to_tables(event_lines(spark, data_dir), f"{out}/events")
    return report_stored_tables(spark, paths[REGISTRATIONS], paths[APP_LOADS], f"{out}/report")


def repair_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores both tables anew without repeated events and under true UTC days."""
    out = scratch_dir(spark, "repair_stored_tables")
    paths = incremental.repair_stored_tables(registrations(spark, data_dir), app_loads(spark, data_dir), out)
    return audit.tagged_union(
        tables.read_table_or_empty(spark, paths[REGISTRATIONS], USER_REGISTRATION), tables.read_table_or_empty(spark, paths[APP_LOADS], APP_LOADED)
    )


def raw_lines_to_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_dir(spark, "raw_lines_to_weekly_report")
    summary, _ = incremental.report_with_deliveries(
        spark, registrations(spark, data_dir), app_loads(spark, data_dir), event_lines(spark, data_dir), out
    )
    return summary


def cohorts_changed_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the stored-history summary, then the weeks the lines change."""
    out = scratch_dir(spark, "cohorts_changed_by_batch")
    regs, loads = registrations(spark, data_dir), app_loads(spark, data_dir)
    run_weekly_report(spark, regs, loads, f"{out}/weekly_summary")
    return incremental.cohorts_changed_by_batch(
        spark, regs, loads, event_lines(spark, data_dir), f"{out}/weekly_summary", f"{out}/work"
    )


def ingest_announced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_dir(spark, "ingest_announced_files")
    incremental.ingest_announced_files(spark, event_files(spark, data_dir), event_lines(spark, data_dir), out)
    return incremental.read_ingested(spark, out)


def validate_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.validate_event_lines(event_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the good lines into the day tables, writes the bad ones to a table
    of their own and returns that."""
    _, quarantine = incremental.split_and_quarantine(event_lines(spark, data_dir), scratch_dir(spark, "quarantine_bad_lines"))
    return spark.read.parquet(quarantine)


def reconcile_file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.reconcile_file_line_counts(event_files(spark, data_dir), event_lines(spark, data_dir))


def infer_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.infer_event_schema(event_lines(spark, data_dir))


def unknown_event_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.unknown_event_kinds(event_lines(spark, data_dir))


def distinct_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.distinct_raw_events(event_lines(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.late_arrival_profile(event_lines(spark, data_dir), event_files(spark, data_dir))


def campaign_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.campaign_registrations(event_lines(spark, data_dir))


def new_users_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.new_users_in_batch(event_lines(spark, data_dir), registrations(spark, data_dir))


def retry_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.retry_file_check(event_lines(spark, data_dir))


def split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split rows of the delivered lines, not stored."""
    return split_events(event_lines(spark, data_dir))


# ---- building blocks, runnable on their own ----------------------------------------------


def dedup_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registering user: earliest time, channel and event of the
    earliest row (ties to the smallest channel, NULL last)."""
    return firsts.dedup_registrations(registrations(spark, data_dir))


def first_app_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loading user: earliest load, device and event of that row."""
    return firsts.first_app_load(app_loads(spark, data_dir))


def user_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """initiator_id, rt, at, week_diff for every registered user."""
    return users(spark, data_dir)


def label_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user table with its cohort label and same-week 0/1 flag."""
    return conversion.label_conversions(users(spark, data_dir), week_lag=0)


def split_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_registration rows split from the delivered lines, not stored."""
    from onramp.operators.split import registrations_of

    return registrations_of(split_events(event_lines(spark, data_dir)))


def split_app_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """app_loaded rows split from the delivered lines, not stored."""
    return app_loads_of(split_events(event_lines(spark, data_dir)))


def weekly_conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly same-week summary, computed without storing it."""
    return metrics.cohort_summary(users(spark, data_dir), week_lag=0)


def next_week_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """users, next-week converters and their share, as one row."""
    return metrics.conversion_rate(users(spark, data_dir), 1, "converted")


def next_week_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed headline line, 'Metric: <percent>%', as a one-row table."""
    return metrics.next_week_conversion_metric(users(spark, data_dir)).select("metric_text")


def read_partitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables stored by day under an extra folder level, then read back
    from above it with their schemas: the extra level adds no column and the
    day stays a string."""
    out = scratch_dir(spark, "read_partitioned_events")
    write_day_table(registrations(spark, data_dir), f"{out}/user_registration/format=parquet")
    write_day_table(app_loads(spark, data_dir), f"{out}/app_loaded/format=parquet")
    regs = tables.read_table(spark, f"{out}/user_registration", USER_REGISTRATION)
    loads = tables.read_table(spark, f"{out}/app_loaded", APP_LOADED)
    return audit.tagged_union(regs, loads)


def weekly_conversion_after_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly same-week report counting only loads at or after signup."""
    return metrics.weekly_conversion_after_signup(users(spark, data_dir), app_loads(spark, data_dir))


def conversion_by_normalized_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and conversion rates per case- and blank-folded channel."""
    return metrics.conversion_by_normalized_channel(users(spark, data_dir, True))


def weekly_next_week_with_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-week weekly summary, flagging cohorts whose next week has ended."""
    return metrics.weekly_next_week_with_completeness(users(spark, data_dir), _data_end(spark, data_dir))


# ---- how figures, users and volumes develop ------------------------------------------------


def conversion_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivery day changed the weekly same-week figures."""
    return restatements.conversion_restatements(
        registrations(spark, data_dir), app_loads(spark, data_dir), event_lines(spark, data_dir), event_files(spark, data_dir)
    )


def load_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app load with the campaign that its user was last seen with."""
    return attribution.load_attribution(app_loads(spark, data_dir), event_lines(spark, data_dir))


def activation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user gets from signing up over two app loads to opening a board."""
    return paths.activation_paths(registrations(spark, data_dir), app_loads(spark, data_dir), event_lines(spark, data_dir))


def stored_weekly_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users over 1, 4, 13 and 52 weeks: stores the weeks of the stored loads, then
    adds the delivered ones as a run of their own."""
    store = scratch_dir(spark, "weekly_users")
    uniques.add_weekly_users(app_loads(spark, data_dir), store, "stored")
    uniques.add_weekly_users(app_loads_of(split_events(event_lines(spark, data_dir))), store, "delivered")
    return uniques.rolling_users(spark, store)


def week_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in both of any two weeks."""
    return overlap.week_overlap_matrix(app_loads(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far fewer or far more stored events than is usual for the weekday."""
    return volume.volume_anomalies(registrations(spark, data_dir), app_loads(spark, data_dir))
