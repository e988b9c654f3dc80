"""Pearson chi-square test of independence between channel and loading.

The contingency table is a distributed group-by; the statistic is summed in
Spark; only the final p-value, a function of two numbers, runs in Python.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

KEY = "initiator_id"

# Ship this module's p-value helper to Python workers by value, so they need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chi2_sf(x: float, dof: int) -> float:
    """Upper-tail probability of the chi-square distribution, closed form.

    For even dof the tail is e^(-x/2) * sum_{i<dof/2} (x/2)^i / i!; for odd dof
    it is erfc(sqrt(x/2)) plus the half-integer terms. Terms are summed in log
    space so large statistics neither overflow nor lose the tail.
    """
    if dof <= 0 or x is None or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    h = x / 2.0
    if dof % 2 == 0:
        terms = [-h + i * math.log(h) - math.lgamma(i + 1) for i in range(dof // 2)]
        head = 0.0
    else:
        terms = [-h + (i - 0.5) * math.log(h) - math.lgamma(i + 0.5) for i in range(1, (dof - 1) // 2 + 1)]
        head = math.erfc(math.sqrt(h))
    if not terms:
        return min(1.0, head)
    top = max(terms)
    return min(1.0, head + math.exp(top) * sum(math.exp(t - top) for t in terms))


@F.pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if (d is None or pd.isna(d) or d <= 0) else chi2_sf(float(v), int(d)) for v, d in zip(x, dof)])


def channel_conversion_significance(users: DataFrame) -> DataFrame:
    """One row: categories, users, chi_square, dof and p_value for the table of
    channel (NULL a category) by outcome (ever loaded or not), over users with a
    non-NULL id. p_value is NULL when dof is 0.

    Each channel row carries both of its cells, and the two outcome totals are
    one-row scalar subqueries, so empty cells are counted without pairing every
    channel with every outcome.
    """
    rows = users.where(F.col(KEY).isNotNull()).groupBy("channel").agg(
        F.count(F.when(F.col("at").isNotNull(), 1)).alias("yes"),
        F.count(F.when(F.col("at").isNull(), 1)).alias("no"),
    )
    totals = rows.agg(
        F.count(F.lit(1)).alias("categories"),
        F.coalesce(F.sum("yes"), F.lit(0)).alias("yes_total"),
        F.coalesce(F.sum("no"), F.lit(0)).alias("no_total"),
    )
    yes_total = totals.select("yes_total").scalar()
    no_total = totals.select("no_total").scalar()
    n = yes_total + no_total
    row_total = F.col("yes") + F.col("no")

    def cell(observed: str, col_total) -> F.Column:
        expected = row_total * col_total / n
        return F.when(expected > 0, F.pow(F.col(observed) - expected, 2) / expected).otherwise(F.lit(0.0))

    stat = rows.agg(F.coalesce(F.sum(cell("yes", yes_total) + cell("no", no_total)), F.lit(0.0)).alias("chi_square"))
    outcomes = (yes_total > 0).cast("long") + (no_total > 0).cast("long")
    categories = totals.select("categories").scalar()
    out = stat.select(
        categories.alias("categories"),
        n.cast("long").alias("users"),
        "chi_square",
        (F.greatest(categories - 1, F.lit(0)) * F.greatest(outcomes - 1, F.lit(0))).cast("long").alias("dof"),
    )
    return out.withColumn("p_value", F.when(F.col("dof") > 0, _chi2_sf_udf("chi_square", "dof")))
