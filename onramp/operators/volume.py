"""Days on which far fewer or far more events were stored than is usual for the weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.functions import utc_date
from onramp.operators.audit import tagged_union

# Earlier weeks that a day is compared with, and the score from which on it stands out.
WEEKS, LIMIT = 8, 5
# Makes the median distance comparable to a standard deviation.
SPREAD = 1.4826


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    return (ordered[(WEEKS - 1) // 2] + ordered[WEEKS // 2]) / F.lit(2.0)


def volume_anomalies(registrations: DataFrame, app_loads: DataFrame, run_day: Column | None = None) -> DataFrame:
    """(table_name, day, rows, expected, score, verdict) per table and day before `run_day` with expected rows.

    expected is the median of the same weekday's rows in the 8 weeks before. score is the distance from it
    in units of the largest of 1, its root and the scaled median distance of those 8 counts. verdict is 'gap' below
    -5, 'spike' above 5, else 'normal'. Days without rows count as 0 and are judged too. `run_day` is the UTC
    date of the latest app load if not given. Rows count by the UTC date of their time, repeats included.
    """
    run_day = utc_date(app_loads.agg(F.max("time")).scalar()) if run_day is None else run_day
    counts = tagged_union(registrations, app_loads).where("time is not null").groupBy("table_name", utc_date("time").alias("day")).agg(F.count("*").alias("rows"))
    # Every day's count is handed to the same weekday of the next weeks, so a day without rows gets its history too.
    handed = counts.select("table_name", F.explode(F.transform(F.sequence(F.lit(1), F.lit(WEEKS)), lambda w: F.date_add("day", w * 7))).alias("day"), "rows")
    history = handed.where(F.col("day") < run_day).groupBy("table_name", "day").agg(F.collect_list("rows").alias("known"))
    weeks = F.concat("known", F.array_repeat(F.lit(0).cast("long"), F.lit(WEEKS) - F.size("known")))
    judged = history.select("table_name", "day", weeks.alias("weeks")).withColumn("expected", _median(F.col("weeks"))).where("expected > 0")
    distance = _median(F.transform("weeks", lambda n: F.abs(n - F.col("expected"))))
    spread = F.greatest(F.lit(1.0), F.sqrt("expected"), F.lit(SPREAD) * distance)
    scored = judged.withColumn("spread", spread).join(counts, ["table_name", "day"], "left").na.fill(0, ["rows"])
    scored = scored.withColumn("score", (F.col("rows") - F.col("expected")) / F.col("spread"))
    verdict = F.when(F.col("score") < -LIMIT, "gap").when(F.col("score") > LIMIT, "spike").otherwise("normal")
    return scored.select("table_name", "day", "rows", "expected", "score", verdict.alias("verdict"))
