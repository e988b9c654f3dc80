"""Typed access to one raw tracker line, parsed as Spark VARIANT.

A delivered line counts as an event only when it is exactly one JSON object
(RFC 8259; surrounding white space allowed). Field values are taken only when
their JSON type is right: a quoted id, a numeric channel or an object where a
string belongs all read as NULL. Everything is a JVM built-in; no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds reported by schema_of_variant for integers that fit in 64 bits.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# ISO-8601 instants the tracker sends: 'T' or a space, optional fraction,
# zone 'Z' or +hh:mm / -hh:mm; no zone means UTC.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
ISO_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# The range of a TIMESTAMP, which counts microseconds in 64 bits.
MAX_EPOCH_SECONDS = 9_223_372_036_853


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Lets the parser accept an object that names a field twice, as RFC 8259 does.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def json_object(line: Column | str) -> Column:
    """The line's JSON object as VARIANT, or NULL when the line is not one.

    The text is parsed as `[<line>,"<hash of the line>"]`. Spark's parser stops
    after the first complete value, so a line with trailing text would otherwise
    pass; requiring the hash as the second and last element rules that out, for a
    line can't hold its own hash. The line must also start (after JSON white
    space) with '{', which makes the first element an object. Blank lines,
    cut-short JSON, plain text, scalars, arrays and several values give NULL. A
    field named twice is accepted where the session allows it (REPEATED_KEYS); the
    last value counts. The checks read only the array header, never the whole object.
    """
    text = _col(line)
    own_hash = F.sha2(text.cast("binary"), 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), own_hash, F.lit('"]')))
    ends_with_hash = (F.variant_get(wrapped, "$[1]", "string") == own_hash) & F.variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    is_object = text.rlike(r"^[ \t\n\r]*\{") & ends_with_hash
    return F.when(is_object, F.variant_get(wrapped, "$[0]", "variant"))


def _path(name: str) -> str:
    return f"$.{name}" if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"


def json_kind(obj: Column | str, name: str) -> Column:
    """JSON kind of a top-level field: 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID'
    for an explicit null, ...; NULL when the field is absent."""
    return F.schema_of_variant(F.variant_get(_col(obj), _path(name), "variant"))


def json_string(obj: Column | str, name: str) -> Column:
    """The field when it is a JSON string (escapes decoded), else NULL."""
    return F.when(json_kind(obj, name) == "STRING", F.variant_get(_col(obj), _path(name), "string"))


def json_long(obj: Column | str, name: str) -> Column:
    """The field when it is a JSON integer within signed 64 bits, else NULL.

    Quoted ids, fractions, exponents and larger integers all give NULL, so an
    id never passes through a double.
    """
    return F.when(json_kind(obj, name).isin(*INTEGER_KINDS), F.variant_get(_col(obj), _path(name), "bigint"))


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to TIMESTAMP; no zone means UTC; anything else is NULL.

    Impossible dates (2024-02-30, hour 24) are NULL too. The session time zone
    plays no part, because a zone is always explicit before the cast.
    """
    t = _col(text)
    zoned = F.when(t.rlike(ISO_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def json_time(obj: Column | str, name: str = "timestamp") -> Column:
    """Event time from ISO-8601 text or a JSON number of epoch seconds."""
    kind = json_kind(obj, name)
    text = F.variant_get(_col(obj), _path(name), "string")
    seconds = F.try_variant_get(_col(obj), _path(name), "decimal(38,6)")
    is_number = kind.isin(*INTEGER_KINDS) | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    in_range = F.abs(seconds) <= F.lit(MAX_EPOCH_SECONDS)
    return (
        F.when(kind == "STRING", parse_instant(text))
        .when(is_number & in_range, F.timestamp_seconds(seconds))
    )
