"""Trip surrogate key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

#: The five fields that identify a trip, in key order.
KEY_COLUMNS = ["vendor_id", "pickup_datetime", "dropoff_datetime",
               "pickup_location_id", "dropoff_location_id"]

#: Placeholder that stands for NULL in the rendered key, so that a NULL field
#: never collapses into its neighbour.
NULL_SENTINEL = "_null_"

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def render_key_field(c: Column, is_time: bool, sentinel: str = NULL_SENTINEL) -> Column:
    """Text of one key field: times to the microsecond, NULL as the sentinel."""
    text = F.date_format(c, _TIME_FORMAT) if is_time else c.cast("string")
    return F.coalesce(text, F.lit(sentinel))


def surrogate_key(df, cols=KEY_COLUMNS, sentinel: str = NULL_SENTINEL) -> Column:
    """Lower-case hex MD5 of the key fields rendered as text and joined by '-'."""
    parts = []
    for name in cols:
        dtype = df.schema[name].dataType
        parts.append(render_key_field(F.col(name), isinstance(dtype, (TimestampNTZType, TimestampType)),
                                      sentinel))
    return F.md5(F.concat_ws("-", *parts))
