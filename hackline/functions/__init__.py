"""Column -> Column building blocks. All are built-in Spark expressions, so
they stay inside whole-stage code generation; no Python UDF is involved."""

from hackline.functions.codes import (
    PAYMENT_DESCRIPTIONS, VENDOR_NAMES, decode_codes, payment_description, vendor_name,
)
from hackline.functions.keys import KEY_COLUMNS, NULL_SENTINEL, render_key_field, surrogate_key
from hackline.functions.money import to_integer, to_money, to_numeric
from hackline.functions.text import normalise_flag, normalise_name, random_id, replace_text
from hackline.functions.time import (
    coerce_timestamp, duration_hours, duration_seconds, epoch_micros, epoch_seconds,
    iso_weekday, micros_to_timestamp, month_text, to_day, to_wall_timestamp,
)

__all__ = [
    "PAYMENT_DESCRIPTIONS", "VENDOR_NAMES", "decode_codes", "payment_description", "vendor_name",
    "KEY_COLUMNS", "NULL_SENTINEL", "render_key_field", "surrogate_key",
    "to_integer", "to_money", "to_numeric",
    "normalise_flag", "normalise_name", "random_id", "replace_text",
    "coerce_timestamp", "duration_hours", "duration_seconds", "epoch_micros", "epoch_seconds",
    "iso_weekday", "micros_to_timestamp", "month_text", "to_day", "to_wall_timestamp",
]
