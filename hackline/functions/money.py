"""Numeric casts for money, distances, codes and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Round to ``decimal(10,2)``, half away from zero. Overflow raises; NaN gives NULL."""
    col = _c(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(col).cast(DecimalType(10, 2))


def to_numeric(c: Column | str, scale: int = 2) -> Column:
    """Cast to ``decimal(18, scale)``, rounding half away from zero."""
    return _c(c).cast(DecimalType(18, scale))


def to_integer(c: Column | str, source_type=None) -> Column:
    """Cast codes and counts to int; fractional input is rounded half away from zero first."""
    col = _c(c)
    if source_type is None or isinstance(source_type, (DoubleType, FloatType, DecimalType)):
        return F.round(col).cast(IntegerType())
    return col.cast(IntegerType())
