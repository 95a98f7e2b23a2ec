"""Comparison helpers: results compared as bags of rows, numbers to 9 digits."""

from __future__ import annotations

import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _order(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_order)
