"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` by ``new`` (case-sensitive, literal)."""
    return F.replace(_c(c), F.lit(old), F.lit(new))


def normalise_flag(c: Column | str) -> Column:
    """Store-and-forward flag with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(_c(c), r"^\s+|\s+$", ""))


def normalise_name(c: Column | str) -> Column:
    """Name compared without surrounding white space and case."""
    return F.lower(F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", ""))


def random_id() -> Column:
    """A random UUID string per row."""
    return F.expr("uuid()")
