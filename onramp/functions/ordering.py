"""Deterministic "first row" selection inside an aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_row_key(*cols: str | Column) -> Column:
    """Ordering key that sorts rows by the given columns, NULLs last in each.

    Used with `min_by(value, key)` so that a group's attributes come from its
    earliest row, ties go to the smallest value, and a NULL never beats a
    value. Strings compare by code point (UTF-8 byte order). The struct itself
    is never NULL, so rows with NULL times still take part.
    """
    parts: list[Column] = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        parts.extend([c.isNull(), c])
    return F.struct(*parts)
