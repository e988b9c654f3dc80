"""Splitting raw tracker lines into registration and app-load rows.

A line yields an event only when it is exactly one JSON object whose `event`
is the string 'registered' or 'app_loaded' (case and blanks count). Fields of
the wrong JSON type read as NULL, malformed lines yield nothing, and nothing
here fails on bad input. The day label is the UTC date of the event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.functions.jsonline import REPEATED_KEYS
from onramp.functions import day_label, json_long, json_object, json_string, json_time
from onramp.sources.schemas import APP_LOADS, REGISTRATIONS

REGISTERED = "registered"
APP_LOADED = "app_loaded"
EVENT_FIELDS = ("event", "time", "initiator_id", "channel", "campaign", "device_type", "browser_version")
SPLIT_FIELDS = ("event", "time", "initiator_id", "channel", "device_type")


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Adds `obj`, the line's JSON object as VARIANT (NULL when not one).

    The line is parsed once here; later steps read typed fields from `obj`.
    `keep` names the input columns carried along (all of them by default). The
    session is told to accept objects that name a field twice.
    """
    lines.sparkSession.conf.set(REPEATED_KEYS, "true")
    carried = [F.col(c) for c in (keep if keep is not None else lines.columns)]
    return lines.select(*carried, json_object(F.col(line_col)).alias("obj"))


def object_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """`keep` plus `obj` for the lines that are one JSON object, each line
    parsed once (see `read_events` for why a generator, not a filter)."""
    parsed = parse_lines(lines, line_col, keep)
    objs = parsed.select(*keep, F.explode_outer(F.when(F.col("obj").isNotNull(), F.array("obj"))).alias("obj"))
    return objs.where(F.col("obj").isNotNull())


def event_fields(obj: Column | str = "obj") -> list[Column]:
    """The seven event-schema fields of a parsed line, typed, in schema order.

    `timestamp` is renamed `time`, as stored.
    """
    o = F.col(obj) if isinstance(obj, str) else obj
    return [
        json_string(o, "event").alias("event"),
        json_time(o, "timestamp").alias("time"),
        json_long(o, "initiator_id").alias("initiator_id"),
        json_string(o, "channel").alias("channel"),
        json_string(o, "campaign").alias("campaign"),
        json_string(o, "device_type").alias("device_type"),
        json_string(o, "browser_version").alias("browser_version"),
    ]


def read_events(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (), fields: tuple[str, ...] = EVENT_FIELDS
) -> DataFrame:
    """Every line that is a JSON object, as `keep` plus typed fields: all seven, or those named.

    The fields are read from the parsed object through a generator rather
    than a filter: a filter on them would be pushed below the parse and parse
    each line again, while a generated row cannot be pushed past, so every
    line is parsed exactly once. Nor can columns be pruned past it, so callers
    name the fields that they need.
    """
    typed = dict(zip(EVENT_FIELDS, event_fields(), strict=True))
    parsed = parse_lines(lines, line_col, keep).select(*keep, "obj", *(typed[f] for f in fields))
    events = parsed.select(*keep, F.explode_outer(F.when(F.col("obj").isNotNull(), F.array(F.struct(*fields)))).alias("_e"))
    return events.where(F.col("_e").isNotNull()).select(*keep, "_e.*")


def split_events(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Registration and app-load rows of raw lines, in one frame.

    Columns: `keep`, then table_name, event, time, initiator_id, channel,
    device_type, derived_tstamp_day. channel is kept only on registrations and
    device_type only on loads. Repeated lines give repeated rows.
    """
    return split_rows(read_events(lines, line_col, keep, SPLIT_FIELDS), keep)


def split_rows(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The registrations and app loads among events of any kind, as `split_events` returns them."""
    events = events.where(F.col("event").isin(REGISTERED, APP_LOADED))
    is_reg = F.col("event") == REGISTERED
    return events.select(
        *keep,
        F.when(is_reg, F.lit(REGISTRATIONS)).otherwise(F.lit(APP_LOADS)).alias("table_name"),
        "event",
        "time",
        "initiator_id",
        F.when(is_reg, F.col("channel")).alias("channel"),
        F.when(~is_reg, F.col("device_type")).alias("device_type"),
        day_label("time").alias("derived_tstamp_day"),
    )


def event_times(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """table_name, time and initiator_id of every row of `split_events`, for callers that need no more.

    Only the event's name is read from every line; the time and the id are read
    from registrations and app loads alone. A filter on the result would read
    its column a second time, so callers filter past an aggregation or a micro-batch.
    """
    named = parse_lines(lines, line_col, ()).select("obj", json_string("obj", "event").alias("event"))
    kept = F.when(F.col("event").isin(REGISTERED, APP_LOADED), F.array(F.struct("event", "obj")))
    events = named.select(F.explode_outer(kept).alias("_e")).where(F.col("_e").isNotNull()).select("_e.*")
    return events.select(
        F.when(F.col("event") == REGISTERED, F.lit(REGISTRATIONS)).otherwise(F.lit(APP_LOADS)).alias("table_name"),
        json_time("obj", "timestamp").alias("time"),
        json_long("obj", "initiator_id").alias("initiator_id"),
    )


def registrations_of(split: DataFrame) -> DataFrame:
    """The user_registration rows of a split frame, in the stored schema."""
    return split.where(F.col("table_name") == REGISTRATIONS).select(
        "event", "time", "initiator_id", "channel", "derived_tstamp_day"
    )


def app_loads_of(split: DataFrame) -> DataFrame:
    """The app_loaded rows of a split frame, in the stored schema."""
    return split.where(F.col("table_name") == APP_LOADS).select(
        "event", "time", "initiator_id", "device_type", "derived_tstamp_day"
    )
