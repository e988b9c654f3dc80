"""Calendar arithmetic on event instants, pinned to UTC.

All helpers take a TIMESTAMP column (an instant) and work from its epoch
microseconds, so results do not depend on the session time zone. Weeks start on
Monday; the gap between two instants counts Monday boundaries, not 7-day spans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, as DATE (NULL stays NULL)."""
    micros = F.unix_micros(_col(ts))
    # Whole days only, which divide without rounding however far off the date is.
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def day_label(ts: Column | str) -> Column:
    """The `yyyy-MM-dd` UTC day label used to partition stored events."""
    return utc_date(ts).cast("string")


def week_monday(ts: Column | str) -> Column:
    """Monday (UTC) of the week holding the instant, as DATE."""
    return F.trunc(utc_date(ts), "week")


def week_gap(later: Column | str, earlier: Column | str) -> Column:
    """Calendar weeks between two instants: days between their Mondays / 7.

    Sunday 2020-12-27 to Friday 2021-01-01 is 1. NULL if either side is NULL;
    negative when `later` is in an earlier week.
    """
    days = F.datediff(week_monday(later), week_monday(earlier))
    return (days / F.lit(7)).cast("int")


def week_label(ts: Column | str, week_year: str = "calendar") -> Column:
    """Cohort label `YYYY-ww` with the two-digit ISO week number.

    week_year="calendar" pairs the calendar year with the ISO week, the label
    of the stored weekly report: 2021-01-01 gives '2021-53' and 2019-12-30
    gives '2019-01'. week_year="iso" uses the ISO week-based year, so every
    label covers exactly one Monday-to-Sunday week ('2020-53', '2020-01');
    prefer it for multi-year history. NULL in gives NULL out.
    """
    d = utc_date(ts)
    if week_year == "calendar":
        year = F.year(d)
    elif week_year == "iso":
        year = F.extract(F.lit("YEAROFWEEK"), d)
    else:
        raise ValueError(f"week_year must be 'calendar' or 'iso', not {week_year!r}")
    week = F.lpad(F.weekofyear(d).cast("string"), 2, "0")
    return F.concat(year.cast("string"), F.lit("-"), week)


MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding the instant, as TIMESTAMP."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
