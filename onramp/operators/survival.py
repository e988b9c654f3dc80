"""Kaplan-Meier curve of days from registration to first app load.

Users still without a load are censored at the end of the data rather than
counted as failures. Work is split into per-user durations (distributed), a
count per duration, and a running product over days; the last step holds one
row per day of history, however many users there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "initiator_id"
MICROS_PER_DAY = 86_400_000_000


def first_load_survival_curve(users: DataFrame, app_loads: DataFrame) -> DataFrame:
    """day, at_risk, events and survival for days 0..longest duration.

    end is the latest load time. Users are non-NULL ids with rt not after end.
    An observed user's duration is floor((at - rt) / 1 day), 0 if at < rt; a
    censored one's is floor((end - rt) / 1 day).
    """
    end = app_loads.agg(F.max("time")).scalar()
    eligible = users.where(F.col(KEY).isNotNull() & F.col("rt").isNotNull() & (F.col("rt") <= end))
    stop = F.coalesce(F.col("at"), end)
    micros = F.unix_micros(stop) - F.unix_micros("rt")
    duration = F.greatest(F.floor(micros / F.lit(MICROS_PER_DAY)), F.lit(0)).cast("int")
    per_user = eligible.select(duration.alias("day"), F.col("at").isNotNull().alias("observed"))
    per_day = per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("leaving"), F.count(F.when(F.col("observed"), 1)).alias("events")
    )
    longest = per_day.agg(F.max("day").alias("last"))
    days = longest.select(F.explode(F.sequence(F.lit(0), F.col("last"))).alias("day"))
    curve = days.join(per_day, "day", "left").fillna(0, ["leaving", "events"])
    ordered = Window.orderBy("day")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("leaving").over(Window.partitionBy())
    at_risk = total - F.coalesce(F.sum("leaving").over(before), F.lit(0))
    curve = curve.withColumn("at_risk", at_risk)
    factor = F.lit(1.0) - F.col("events") / F.col("at_risk")
    zeros = F.sum(F.when(factor <= 0, 1).otherwise(0)).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    log_sum = F.sum(F.when(factor > 0, F.log(factor)).otherwise(0.0)).over(
        ordered.rowsBetween(Window.unboundedPreceding, 0)
    )
    survival = F.when(zeros > 0, F.lit(0.0)).otherwise(F.exp(log_sum))
    return curve.select("day", F.col("at_risk").cast("long").alias("at_risk"), F.col("events").cast("long").alias("events"), survival.alias("survival"))
