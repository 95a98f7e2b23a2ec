"""Relational building blocks over DataFrames.

Most are one DataFrame call; they exist so that jobs read as the data work
they do, and so that the broadcast decision is made in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

#: Largest lookup (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- projections and filters -------------------------------------------------


def replace_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Rewritten columns first, in the given order, then the others in their order."""
    lowered = {k.lower() for k in exprs}
    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in lowered]
    return df.select(*[e.alias(k) for k, e in exprs.items()], *rest)


def filter_on_date(df: DataFrame, ts_col: str, day: str) -> DataFrame:
    """Rows whose timestamp falls on calendar ``day``; Catalyst turns it into a range."""
    return df.where(F.to_date(_c(ts_col)) == F.lit(day).cast("date"))


def filter_between(df: DataFrame, ts_col: str, lo: str, hi: str) -> DataFrame:
    """Inclusive timestamp range; a date-only bound means midnight."""
    return df.where(_c(ts_col).between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")))


def collect_objects(df: DataFrame, by: list[str], name: str) -> DataFrame:
    """One row per group with all its rows as an array of objects, sorted by their fields in order, nulls first.

    For groups that are small by nature, like the columns of a file or the reports of a trip.
    """
    return df.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(*(c for c in df.columns if c not in by)))).alias(name))


def group_equal_rows(df: DataFrame, columns: list[str] | None = None, task_rows: int = 250_000) -> GroupedData:
    """``df`` grouped by ``columns`` (default all), null equal to null, for groups about as many as the rows.

    Rows are dealt out by a hash of those columns before they are grouped, about ``task_rows`` to a task, so that
    no task keeps the distinct rows of a whole input split. That hash, ``_deal``, is the first grouping column.
    """
    cols = [F.col(f"`{c}`") for c in columns or df.columns]
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // task_rows))
    # Grouping on the hash as well lets the groups form where the rows are, without another shuffle.
    return df.withColumn("_deal", F.xxhash64(*cols)).repartition(tasks, "_deal").groupBy("_deal", *cols)


# -- joins -------------------------------------------------------------------

def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most that many plus one)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_side(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The lookup marked for broadcast when its size is proven small, else left to the planner."""
    return F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
