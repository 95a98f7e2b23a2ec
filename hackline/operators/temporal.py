"""Joins on time: the latest event before a row, and intervals that overlap.

Both order the rows of a group by time, so no row is paired with all others. A
group may hold most of a table, so it is cut into slots of time that are
sorted by themselves. What a slot needs to know of the others is in a summary
with one row per group and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hackline.functions.time import epoch_seconds

SLOT_SECONDS = 3600


def _slot(at: Column | str) -> Column:
    return F.floor(epoch_seconds(at) / SLOT_SECONDS)


def latest_before(rows: DataFrame, events: DataFrame, by: list[str], at: str, event: str) -> DataFrame:
    """Adds ``event`` to every row: the latest time in that column of ``events`` that is not later than ``at``.

    Only events with equal ``by`` columns count. Rows without such an event, and
    rows with a null in ``by`` or ``at``, keep a null. Repeated events change nothing.
    """
    asked = rows.withColumns({"_row": F.lit(True), "_at": F.col(at)})
    known = events.dropna(subset=[*by, event]).select(*by, event, F.col(event).alias("_at"))
    moments = asked.unionByName(known, allowMissingColumns=True).withColumn("_slot", _slot("_at"))
    # Events at the very moment of a row are in its frame, whatever their order.
    until_now = Window.partitionBy(*by, "_slot").orderBy("_at")
    earlier_slots = Window.partitionBy(*by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy(*by, "_slot").agg(F.max(event).alias("_latest"))
               .withColumn("_latest", F.max("_latest").over(earlier_slots)))
    return (moments.withColumn(event, F.max(event).over(until_now)).where("_row")
            .join(carried, [*by, "_slot"], "left")
            .select(*rows.columns, F.coalesce(event, "_latest").alias(event)))


def count_overlaps(intervals: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
    """Per group: ``intervals``, how many of them overlap another (``accompanied``), and ``overlapping_pairs``.

    An interval holds its start but not its end. Those that do not end after their
    start are left out, as are rows with a null in any of these columns.
    """
    opening = F.struct(F.col(start).alias("at"), F.col(end).alias("until"), F.lit(1).alias("change"))
    closing = F.struct(F.col(end).alias("at"), F.lit(None).cast("timestamp_ntz").alias("until"), F.lit(-1).alias("change"))
    moments = (intervals.dropna(subset=by).where(F.col(end) > F.col(start))
               .select(*by, F.explode(F.array(opening, closing)).alias("m")).select(*by, "m.*")
               .withColumns({"slot": _slot("at"), "opened": F.when(F.col("change") == 1, F.col("at"))}))
    next_opened = F.expr("lead(opened) IGNORE NULLS")
    order = Window.partitionBy(*by, "slot").orderBy("at", "change", "until")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    slots = Window.partitionBy(*by).orderBy("slot")
    summary = (moments.groupBy(*by, "slot").agg(F.sum("change").alias("change"), F.min("opened").alias("opened"))
               .select(*by, "slot", F.sum("change").over(slots.rowsBetween(Window.unboundedPreceding, -1)).alias("open_before"),
                       next_opened.over(slots).alias("opened_after")))
    others = F.coalesce("open_here", F.lit(0)) + F.coalesce("open_before", F.lit(0))
    joined = F.coalesce("next_here", "opened_after") < F.col("until")
    return (moments.select(*by, "slot", "change", "until", F.sum("change").over(before).alias("open_here"),
                           next_opened.over(order).alias("next_here"))
            .where("change = 1").join(summary, [*by, "slot"])
            .groupBy(*by).agg(F.count(F.lit(1)).alias("intervals"),
                              F.count_if((others > 0) | F.coalesce(joined, F.lit(False))).alias("accompanied"),
                              F.sum(others).cast("bigint").alias("overlapping_pairs")))
