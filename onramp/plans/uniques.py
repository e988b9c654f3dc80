"""Active users over any number of weeks, from a small store that deliveries extend.

The store holds a sketch of the distinct users of each week and run. Sketches of several weeks or runs merge into
that of their union, so neither older loads nor users are read again, and taking the
same loads in twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.functions import week_monday
from onramp.operators.conversion import KEY

# The sketch keeps 2^14 registers: a standard error of 0.8 % of the count.
PRECISION = 14
WINDOWS = (1, 4, 13, 52)


def add_weekly_users(app_loads: DataFrame, store: str, run: str) -> None:
    """Adds the weeks of some loads to the store. `run` names these loads; the same name again replaces
    what that run has stored, so a failed run can be repeated. Loads without an id or a time don't count."""
    loads = app_loads.where(F.col(KEY).isNotNull() & F.col("time").isNotNull())
    weeks = loads.groupBy(week_monday("time").alias("week_monday")).agg(F.hll_sketch_agg(KEY, F.lit(PRECISION)).alias("users"))
    weeks.write.mode("overwrite").parquet(f"{store.rstrip('/')}/run={run}")


def rolling_users(spark: SparkSession, store: str, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """(week_monday, weeks, approx_users) per stored week and window length.

    approx_users estimates the distinct users of that week and the weeks - 1 calendar weeks
    before it. Weeks without loads have no row but keep their place in a window.
    """
    stored = spark.read.schema("week_monday date, users binary, run string").parquet(store)
    weeks = stored.groupBy("week_monday").agg(F.hll_union_agg("users").alias("users"))
    # Each week counts for itself and for the windows that end in a later week.
    reach = F.inline(F.array(*(F.struct(F.lit(w).alias("weeks"), F.sequence(F.lit(0), F.lit(w - 1)).alias("later")) for w in windows)))
    spread = weeks.select("week_monday", "users", reach).select(F.explode("later").alias("later"), "weeks", "users", "week_monday")
    spread = spread.select(F.date_add("week_monday", F.col("later") * 7).alias("week_monday"), "weeks", "users")
    merged = spread.join(weeks.select("week_monday"), "week_monday", "left_semi").groupBy("week_monday", "weeks")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
