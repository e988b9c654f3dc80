"""Result comparison helpers: multisets of rows, tolerant on floats and
explicit about time zones."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    return ("s", str(v))


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    if a == e:
        return
    missing = [r for r in e if r not in a][:5]
    extra = [r for r in a if r not in e][:5]
    raise AssertionError(f"{context}: {len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
