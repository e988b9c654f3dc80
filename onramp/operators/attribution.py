"""The marketing campaign behind each app load: the latest one its user was seen with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onramp.functions import utc_date
from onramp.operators.conversion import KEY
from onramp.operators.split import APP_LOADED, read_events

LOAD = (KEY, "time", "device_type")


def load_attribution(app_loads: DataFrame, lines: DataFrame) -> DataFrame:
    """(initiator_id, time, device_type, campaign, seen_at) per distinct load, stored or in the lines.

    A sighting is an event of any kind that names a campaign. A load gets its user's latest one at
    or before its time; of several at that time the smallest campaign. Loads without an id, a
    time or a sighting get NULLs.

    The search for the latest sighting runs per user and day; what a day starts with comes from one
    row per user and earlier day. So the rows of a very active user are spread over tasks. Only days with
    something to start with go back to the loads. Loads and sightings come from one pass over the lines.
    """
    is_load, no_text = F.lit(True).alias("is_load"), F.lit(None).cast("string")
    load = F.when(F.col("event") == APP_LOADED, F.struct(*LOAD, is_load, no_text.alias("campaign")))
    names_campaign = F.col(KEY).isNotNull() & F.col("time").isNotNull() & F.col("campaign").isNotNull()
    sighting = F.when(names_campaign, F.struct(KEY, "time", no_text.alias("device_type"), F.lit(False).alias("is_load"), "campaign"))
    delivered = read_events(lines).select(F.explode(F.array_compact(F.array(load, sighting))).alias("row")).select("row.*")
    rows = app_loads.select(*LOAD, is_load, no_text.alias("campaign")).unionByName(delivered)
    rows = rows.groupBy(*LOAD, "is_load").agg(F.min("campaign").alias("campaign"))
    seen = F.when(~F.col("is_load"), F.struct(F.col("time").alias("seen_at"), "campaign"))
    # A struct is never NULL itself, so no row is filtered out ahead of the join and both of its sides share the shuffle above.
    day = utc_date("time").alias("day")
    part = F.struct(KEY, day)
    before = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(KEY, day).agg(F.max(seen).alias("latest")).withColumn("earlier", F.last("latest", ignorenulls=True).over(before))
    days = days.where(F.col("earlier").isNotNull()).select(F.struct(KEY, "day").alias("part"), "earlier")
    # Only plain columns are shuffled; what the search needs is derived from them afterwards. Sightings sort before loads of the same time.
    placed = rows.repartition(part).select(part.alias("part"), "time", "device_type", "is_load", seen.alias("seen"))
    within = Window.partitionBy("part").orderBy("time", "is_load").rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("seen", F.last("seen", ignorenulls=True).over(within)).where("is_load").join(days, "part", "left")
    return found.withColumn("seen", F.coalesce("seen", "earlier")).select(f"part.{KEY}", "time", "device_type", "seen.campaign", "seen.seen_at")
