"""Wall-clock time helpers.

Trip times are timestamps without zone (``timestamp_ntz``). Older deliveries
store them as epoch microseconds. Every helper here works on the wall-clock
value itself, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, IntegerType, LongType, ShortType, StringType, TimestampNTZType, TimestampType,
)

def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
_MICROS_PER_SECOND = 1_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_to_timestamp(c: Column | str) -> Column:
    """Epoch microseconds -> wall-clock timestamp (1970-01-01 00:00:00 plus v µs)."""
    return F.timestamp_add("MICROSECOND", _c(c), _epoch())


def to_wall_timestamp(c: Column | str) -> Column:
    """Cast to a timestamp without zone."""
    return _c(c).cast(TimestampNTZType())


def coerce_timestamp(df: DataFrame, name: str) -> Column:
    """Real timestamp for column ``name`` whatever its stored type.

    Integers are epoch microseconds; anything else is cast. The branch is taken
    on the column's type at plan time, since a SQL CASE cannot mix both casts.
    """
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        return micros_to_timestamp(col.cast(LongType()))
    if isinstance(dtype, TimestampNTZType):
        return col
    if isinstance(dtype, (TimestampType, StringType)):
        return col.cast(TimestampNTZType())
    return col.cast(TimestampNTZType())


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _c(c))


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds (floor) of a wall-clock timestamp."""
    micros = epoch_micros(c)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND))) / _MICROS_PER_SECOND).cast(LongType())


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Difference of whole epoch seconds; negative when the end is earlier."""
    return epoch_seconds(end) - epoch_seconds(start)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Difference of whole epoch seconds divided by 3600, as a double."""
    return duration_seconds(start, end) / F.lit(3600.0)


def to_day(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_c(c))


def month_text(c: Column | str) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(_c(c), "yyyy-MM")


def iso_weekday(c: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(_c(c)) + 1
