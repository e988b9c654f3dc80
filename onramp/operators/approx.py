"""Bounded-memory estimates for long histories: distinct users per week or
day (HyperLogLog sketches), first-load delay quantiles (Greenwald-Khanna sketches)
and heavy app loaders (frequent-item sketches)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.functions import utc_date, week_label

KEY = "initiator_id"
# Registers of a distinct-count sketch, as a power of two: a standard error of 0.7%.
DISTINCT_LG_K = 14
# percentile_approx accuracy; rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def _distinct(key: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(key, DISTINCT_LG_K))


def weekly_registered_users_approx(registrations: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Estimated distinct registering ids per label of each row's own time."""
    rows = registrations.where(F.col(KEY).isNotNull() & F.col("time").isNotNull())
    return rows.groupBy(week_label("time", week_year).alias("registration_week")).agg(
        _distinct(KEY).alias("approx_users")
    )


def daily_active_loaders_approx(app_loads: DataFrame) -> DataFrame:
    """Exact loads and estimated distinct loading ids per UTC day."""
    rows = app_loads.where(F.col(KEY).isNotNull() & F.col("time").isNotNull())
    return rows.groupBy(utc_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("loads"), _distinct(KEY).alias("approx_users")
    )


# Ids tracked by a heavy-hitter sketch. An estimate is then too high by at most 0.03% of all loads.
TRACKED_IDS = 10_000


def top_app_loaders_approx(app_loads: DataFrame, support: float = 0.01, tracked: int = TRACKED_IDS) -> DataFrame:
    """Ids whose loads exceed `support` of all loads with a non-NULL id, in one
    bounded-memory pass.

    Estimates are never too low, so no id above the support is missed, and at most
    1 / support ids can be above it. Those that are reported wrongly lie below it by no more than the
    sketch's error, 3.5 / `tracked` of all loads.
    """
    # Room for ids that the error lifts over the support.
    most = int(2 / support)
    top = F.expr(f"approx_top_k({KEY}, {most}, {max(tracked, most)})")
    found = app_loads.where(F.col(KEY).isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return found.select("n", F.inline("top")).where(F.col("count") > F.col("n") * F.lit(support)).select(
        F.col("item").alias(KEY), F.col("count").alias("approx_loads")
    )


def time_to_first_load_quantiles(users: DataFrame, week_year: str = "calendar") -> DataFrame:
    """Per registration week: users whose first load is not before rt, and the
    approximate median and 90th percentile of hours from rt to that load."""
    ok = users.where(
        F.col(KEY).isNotNull() & F.col("at").isNotNull() & F.col("rt").isNotNull() & (F.col("at") >= F.col("rt"))
    )
    gap = (F.unix_micros("at") - F.unix_micros("rt")) / F.lit(3_600_000_000.0)
    q = F.percentile_approx(gap, [0.5, 0.9], QUANTILE_ACCURACY)
    out = ok.groupBy(week_label("rt", week_year).alias("registration_week")).agg(
        F.count(F.lit(1)).alias("users"), q.alias("_q")
    )
    return out.select("registration_week", "users", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
