"""How many users are active in both of any two weeks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.functions import week_monday
from onramp.operators.conversion import KEY

# Users whose weeks are compared at a time.
USERS = 4096


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts pairs of weeks over a few thousand users at a time, as the product of their table
    of users by weeks with itself."""
    for batch in batches:
        for first in range(0, len(batch), USERS):
            lists = batch.column("weeks").slice(first, USERS)
            weeks, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            active = np.zeros((len(lists), len(weeks)), np.float32)
            active[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), column] = 1
            both = np.triu(active.T @ active).astype(np.int64)
            a, b = np.nonzero(both)
            yield pa.RecordBatch.from_arrays([pa.array(weeks[a]), pa.array(weeks[b]), pa.array(both[a, b])], names=["first", "second", "users"])


def week_overlap_matrix(app_loads: DataFrame) -> DataFrame:
    """(first_monday, second_monday, both_users) per pair of weeks that share a user, each with itself included.

    A user is active in a calendar week (UTC) with any load. Loads are reduced to one list of weeks
    per user; tasks then count all pairs of weeks at once, and only these counts are shuffled, never pairs per user.
    """
    loads = app_loads.where(F.col(KEY).isNotNull() & F.col("time").isNotNull())
    weeks = loads.select(KEY, F.unix_date(week_monday("time")).alias("week")).distinct()
    per_user = weeks.groupBy(KEY).agg(F.collect_list("week").alias("weeks")).select("weeks")
    counts = per_user.mapInArrow(_overlaps, "first int, second int, users long").groupBy("first", "second").agg(F.sum("users").alias("both_users"))
    return counts.select(F.date_from_unix_date("first").alias("first_monday"), F.date_from_unix_date("second").alias("second_monday"), "both_users")
