"""Decoders for the coded columns of trip records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Technology provider codes and their names. Any other code decodes to NULL.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

# Payment type codes and their descriptions. Any other code, NULL included,
# decodes to the default below.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_DEFAULT = "Empty"


def decode_codes(c: Column | str, mapping: dict, default=None) -> Column:
    """A simple CASE over ``mapping``; unmatched values (and NULL) get ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in mapping.items():
        expr = F.when(col == code, F.lit(label)) if expr is None else expr.when(col == code, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def vendor_name(c: Column | str) -> Column:
    """Vendor code -> provider name; codes other than 1, 2 and 4 give NULL."""
    return decode_codes(c, VENDOR_NAMES)


def payment_description(c: Column | str) -> Column:
    """Payment code -> description; unknown codes and NULL give 'Empty'."""
    return decode_codes(c, PAYMENT_DESCRIPTIONS, PAYMENT_DEFAULT)
