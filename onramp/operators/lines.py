"""Audits of raw deliveries: line validation, event kinds, repeats, schema
discovery, redelivered files, manifest reconciliation and lateness.

All of them parse each line once with `parse_lines` and aggregate JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.functions import json_long, json_string, json_time
from onramp.functions.jsonline import INTEGER_KINDS
from onramp.operators.audit import normalize_label
from onramp.operators.split import APP_LOADED, REGISTERED, event_fields, object_lines, parse_lines, read_events, split_events
from onramp.functions import first_row_key

KEY = "initiator_id"

# Line statuses, in the order they are tested.
STATUSES = ("blank", "not_json", "no_event", "other_event", "bad_id", "bad_time", "ok")
QUARANTINED = ("not_json", "no_event", "bad_id", "bad_time")


def checked_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_number")) -> DataFrame:
    """`keep`, the line, its validation status (the first that applies of STATUSES) and its event fields."""
    parsed = parse_lines(lines, "line", (*keep, "line"))
    obj = F.col("obj")
    event = json_string(obj, "event")
    status = (
        F.when(F.col("line").rlike(r"^\s*$"), "blank")
        .when(obj.isNull(), "not_json")
        .when(event.isNull(), "no_event")
        .when(~event.isin(REGISTERED, APP_LOADED), "other_event")
        .when(json_long(obj, KEY).isNull(), "bad_id")
        .when(json_time(obj, "timestamp").isNull(), "bad_time")
        .otherwise("ok")
    )
    return parsed.select(*keep, "line", status.alias("status"), *event_fields())


def line_status(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_number")) -> DataFrame:
    """`keep`, the line and its validation status."""
    return checked_lines(lines, keep).select(*keep, "line", "status")


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """source_file, line_number and status of every delivered line."""
    return line_status(lines).select("source_file", "line_number", "status")


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines carrying a broken or incomplete event, with the text as received."""
    return (
        line_status(lines)
        .where(F.col("status").isin(*QUARANTINED))
        .select("source_file", "line_number", "status", "line")
    )


def unknown_event_kinds(lines: DataFrame) -> DataFrame:
    """Event values of JSON-object lines that the split drops, with counts."""
    events = read_events(lines).select("event")
    kept = F.col("event").isin(REGISTERED, APP_LOADED)
    return (
        events.where(F.col("event").isNull() | ~kept)
        .groupBy("event")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("event", normalize_label("event").alias("normalized"), "lines")
    )


def distinct_raw_events(lines: DataFrame) -> DataFrame:
    """One row per distinct seven-field event of any kind, with copies received
    and the number of files holding it. Key order, spacing, escapes and zone
    spelling of the same values all map to one event."""
    events = read_events(lines, "line", ("source_file",))
    fields = ["event", "time", KEY, "channel", "campaign", "device_type", "browser_version"]
    return events.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files")
    )


def campaign_registrations(lines: DataFrame) -> DataFrame:
    """Registrations per raw campaign value (NULL included): lines, distinct
    users and the earliest readable time."""
    regs = read_events(lines).where(F.col("event") == REGISTERED)
    return regs.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(KEY).alias("users"),
        F.min("time").alias("first_time"),
    )


def infer_event_schema(lines: DataFrame) -> DataFrame:
    """Top-level fields of all JSON-object lines, the type each would take and
    the number of objects holding it with a non-null value.

    Types: 'bigint' (all integers within 64 bits), 'double' (all numbers, some
    not such integers), 'boolean', 'struct', 'array', else 'string' (all
    strings, mixed kinds, or only nulls). Field names compare exactly.
    """
    fields = object_lines(lines).select(F.explode(F.try_variant_get("obj", "$", "map<string,variant>")).alias("field", "value"))
    kind = F.schema_of_variant("value")
    is_int = kind.isin(*INTEGER_KINDS)
    is_num = is_int | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")
    counts = fields.groupBy("field").agg(
        F.count(F.when(kind != "VOID", 1)).alias("lines"),
        F.count(F.when(is_int, 1)).alias("_int"),
        F.count(F.when(is_num, 1)).alias("_num"),
        F.count(F.when(kind == "BOOLEAN", 1)).alias("_bool"),
        F.count(F.when(kind.startswith("OBJECT"), 1)).alias("_obj"),
        F.count(F.when(kind.startswith("ARRAY"), 1)).alias("_arr"),
    )
    n = F.col("lines")
    json_type = (
        F.when(n == 0, "string")
        .when(F.col("_int") == n, "bigint")
        .when(F.col("_num") == n, "double")
        .when(F.col("_bool") == n, "boolean")
        .when(F.col("_obj") == n, "struct")
        .when(F.col("_arr") == n, "array")
        .otherwise("string")
    )
    return counts.select("field", json_type.alias("json_type"), "lines")


RETRY_SUFFIX = "-retry1.jsonl"


def retry_file_check(lines: DataFrame) -> DataFrame:
    """Each '-retry1' file against its original: lines, whether the original
    arrived, and whether both hold the same (line_number, line) pairs.

    Pairs are matched by grouping on (original, line_number, digest of the
    line), so files are compared without collecting any of them and no text is
    shuffled. The names of the retries come from the file names alone.
    """
    is_retry = F.col("source_file").endswith(RETRY_SUFFIX)
    stem = F.expr(f"substring(source_file, 1, length(source_file) - {len(RETRY_SUFFIX)})")
    original_name = F.concat(stem, F.lit(".jsonl"))
    digest = F.unhex(F.md5(F.col("line").cast("binary"))).alias("digest")
    originals = lines.join(lines.where(is_retry).select(original_name.alias("source_file")).distinct(), "source_file", "left_semi")
    both = lines.where(is_retry).select(original_name.alias("original_file"), "line_number", digest, F.lit(1).alias("r"), F.lit(0).alias("o")).unionByName(
        originals.select(F.col("source_file").alias("original_file"), "line_number", digest, F.lit(0).alias("r"), F.lit(1).alias("o"))
    )
    pairs = both.groupBy("original_file", "line_number", "digest").agg(F.sum("r").alias("r"), F.sum("o").alias("o"))
    original_present = F.sum("o") > 0
    return pairs.groupBy("original_file").agg(
        F.sum("r").alias("lines"),
        original_present.alias("original_present"),
        (original_present & F.bool_and((F.col("r") > 0) & (F.col("o") > 0))).alias("identical"),
    ).select(
        F.regexp_replace("original_file", r"\.jsonl$", RETRY_SUFFIX).alias("retry_file"), "original_file", "lines", "original_present", "identical"
    )


def file_deliveries(files: DataFrame) -> DataFrame:
    """One row per announced file: notices, declared_lines, first_delivered_at."""
    return files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("notices"),
        F.max("declared_lines").alias("declared_lines"),
        F.min("delivered_at").alias("first_delivered_at"),
    )


def reconcile_file_line_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The manifest against the lines received, one status per file."""
    announced = file_deliveries(files)
    received = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("actual_lines"))
    both = announced.join(received, "source_file", "full_outer")
    notices = F.coalesce("notices", F.lit(0))
    actual = F.coalesce("actual_lines", F.lit(0))
    status = (
        F.when(notices == 0, "unannounced")
        .when(actual == 0, "missing")
        .when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("declared_lines") != actual, "mismatch")
        .otherwise("ok")
    )
    return both.select(
        "source_file",
        notices.alias("notices"),
        "declared_lines",
        actual.alias("actual_lines"),
        "first_delivered_at",
        status.alias("status"),
    )


def timed_lines_with_delivery(lines: DataFrame, files: DataFrame) -> DataFrame:
    """JSON-object lines with a readable time, of announced files only, with
    the file's first delivery time: source_file, time, delivered_at."""
    events = read_events(lines, "line", ("source_file",)).where(F.col("time").isNotNull())
    delivered = files.groupBy("source_file").agg(F.min("delivered_at").alias("delivered_at"))
    return events.select("source_file", "time").join(delivered, "source_file")


def late_arrival_profile(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per UTC delivery day: events, those over 1 and 7 days late, and the
    worst lateness in hours."""
    from onramp.functions import utc_date

    timed = timed_lines_with_delivery(lines, files)
    late_us = F.unix_micros("delivered_at") - F.unix_micros("time")
    return timed.groupBy(utc_date("delivered_at").alias("delivery_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(late_us > F.lit(86_400_000_000), 1)).alias("late_1d"),
        F.count(F.when(late_us > F.lit(7 * 86_400_000_000), 1)).alias("late_7d"),
        (F.max(late_us) / F.lit(3_600_000_000.0)).alias("max_lateness_hours"),
    )


def new_users_in_batch(lines: DataFrame, registrations: DataFrame) -> DataFrame:
    """Ids registering in the lines with no stored registration: first time,
    registration rows and the channel of the first such row."""
    regs = split_events(lines).where(F.col("table_name") == "user_registration").where(F.col(KEY).isNotNull())
    per_user = regs.groupBy(KEY).agg(
        F.min("time").alias("first_registration"),
        F.count(F.lit(1)).alias("registrations"),
        F.min_by("channel", first_row_key("time", "channel")).alias("channel"),
    )
    stored = registrations.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return per_user.join(stored, KEY, "left_anti")
