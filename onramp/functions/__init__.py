"""Column expressions shared by the operators: calendar weeks and JSON fields."""

from onramp.functions.weeks import (
    day_label,
    utc_date,
    utc_hour,
    week_gap,
    week_label,
    week_monday,
)
from onramp.functions.jsonline import (
    json_kind,
    json_long,
    json_object,
    json_string,
    json_time,
)
from onramp.functions.ordering import first_row_key

__all__ = [
    "day_label",
    "utc_date",
    "utc_hour",
    "week_gap",
    "week_label",
    "week_monday",
    "json_kind",
    "json_long",
    "json_object",
    "json_string",
    "json_time",
    "first_row_key",
]
