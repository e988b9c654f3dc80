"""Each user's first event, chosen deterministically.

Users are distinct `initiator_id` values; all NULL-id rows form one user. The
first time is the earliest non-NULL time. Attributes come from the earliest
row, ties to the smallest value, NULL last, so repeated rows or row order
never change the answer. Aggregation is partial before the shuffle, so a user
holding a large share of all rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.functions import first_row_key
from onramp.sources.schemas import APP_LOADS, REGISTRATIONS, TABLE_ATTRIBUTE


def first_per_user(
    events: DataFrame,
    attributes: tuple[str, ...] = (),
    key: str = "initiator_id",
    time: str = "time",
    time_alias: str | None = None,
    prereduce: bool = False,
) -> DataFrame:
    """One row per user: earliest time plus attributes of the earliest row.

    The row order is time, then each attribute in turn, NULLs last, so all
    attributes come from the same row. With no attributes only `min(time)` is
    computed, which keeps the aggregation a plain hash aggregate.

    Choosing a row needs a sort-based aggregate. With `prereduce`, rows are
    first reduced to the earliest time per (user, attributes) by a hash
    aggregate, which is exact (only a group's earliest row can be first) and
    leaves the sort a handful of rows per user; use it on large tables where
    users repeat the same attributes many times.
    """
    if attributes and prereduce:
        events = events.groupBy(key, *attributes).agg(F.min(time).alias(time))
    aggs = [F.min(time).alias(time_alias or time)]
    if attributes:
        chosen = F.min_by(F.struct(*attributes), first_row_key(time, *attributes))
        aggs.append(chosen.alias("_first"))
    out = events.groupBy(key).agg(*aggs)
    if attributes:
        out = out.select(key, time_alias or time, *[F.col("_first")[a].alias(a) for a in attributes])
    return out


def dedup_registrations(registrations: DataFrame) -> DataFrame:
    """One row per registering user: initiator_id, time, channel, event."""
    return first_per_user(registrations, ("channel", "event"))


def first_app_load(app_loads: DataFrame) -> DataFrame:
    """One row per loading user: initiator_id, time, device_type, event."""
    return first_per_user(app_loads, ("device_type", "event"), prereduce=True)


def first_events_with_day(registrations: DataFrame, app_loads: DataFrame) -> DataFrame:
    """First registration and first app load of every user, with the attribute
    and day label of that earliest row, one frame keyed by table_name."""
    parts = []
    for name, frame in ((REGISTRATIONS, registrations), (APP_LOADS, app_loads)):
        attr = TABLE_ATTRIBUTE[name]
        firsts = first_per_user(
            frame.withColumnRenamed(attr, "attribute"), ("attribute", "derived_tstamp_day"), prereduce=name == APP_LOADS
        )
        parts.append(firsts.select(F.lit(name).alias("table_name"), "initiator_id", "time", "attribute", "derived_tstamp_day"))
    return parts[0].unionByName(parts[1])
