"""Questions asked of one month of yellow trips, and the month's rewrite.

The month is a monthly file's rows as stored (no repair). Each question is a
single scan with partial aggregation; the least-used zone aggregates before it
joins, so the join sees one row per pickup location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackline.functions.time import duration_hours
from hackline.operators.relational import filter_on_date, lookup_side


def _col(df: DataFrame, name: str):
    for c in df.columns:
        if c.lower() == name.lower():
            return F.col(f"`{c}`")
    raise KeyError(name)


def month_rows(df: DataFrame, file_name: str) -> DataFrame:
    """Rows delivered in one monthly file."""
    return df.where(_col(df, "source_file") == F.lit(file_name))


def trips_on_day(month: DataFrame, day: str, ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips whose pickup falls on calendar ``day``."""
    col = next(c for c in month.columns if c.lower() == ts_col.lower())
    return filter_on_date(month, col, day).agg(F.count(F.lit(1)).alias("n"))


def longest_trip_hours(month: DataFrame) -> DataFrame:
    """Greatest whole-second duration in hours; no outlier filter."""
    return month.agg(F.max(duration_hours(_col(month, "tpep_pickup_datetime"),
                                          _col(month, "tpep_dropoff_datetime")))
                     .alias("longest_trip_hours"))


def least_frequent_zone(month: DataFrame, zones: DataFrame, k: int = 1) -> DataFrame:
    """``(Zone, count)`` of the location(s) with the fewest pickups among those with any.

    Counting happens before the join; ids missing from the lookup drop out of
    the inner join; ties go to the smaller location id.
    """
    counts = month.groupBy(_col(month, "PULocationID").alias("location_id")).count()
    lookup = zones.select(_col(zones, "LocationID").cast("int").alias("zone_id"),
                          _col(zones, "Zone").alias("Zone"))
    side = lookup_side(lookup)
    joined = counts.join(side, counts["location_id"] == side["zone_id"], "inner")
    return (joined.orderBy(F.col("count").asc(), F.col("location_id").asc())
            .limit(k).select("Zone", F.col("count").cast("bigint").alias("count")))


def write_repartitioned(df: DataFrame, path: str, n: int = 4) -> DataFrame:
    """Spread rows evenly over ``n`` Parquet files in a new folder; returns them read back.

    A folder that exists is an error, so that no files of others are replaced.
    """
    df.repartition(n).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def batch_report(month: DataFrame, zones: DataFrame, day: str) -> DataFrame:
    """The three answers in one row.

    The day count and the longest trip come from one aggregate over the
    month; the least-used zone is one row, computed by its own plan and
    attached as two literal columns.
    """
    pickup = _col(month, "tpep_pickup_datetime")
    answers = month.agg(
        F.count_if(F.to_date(pickup) == F.lit(day).cast("date")).cast("bigint").alias("trips_on_day"),
        F.max(duration_hours(pickup, _col(month, "tpep_dropoff_datetime"))).alias("longest_trip_hours"))
    least = least_frequent_zone(month, zones).collect()
    zone, count = (least[0]["Zone"], least[0]["count"]) if least else (None, None)
    return answers.select("trips_on_day", "longest_trip_hours",
                          F.lit(zone).cast("string").alias("least_frequent_zone"),
                          F.lit(count).cast("bigint").alias("least_frequent_zone_count"))


# -- reference SQL (DuckDB, over the raw inputs) --------------------------------

_MONTH = "FROM yellow_trips_v2 WHERE source_file = 'yellow_tripdata_2024-11.parquet'"
MONTH_ROWS_SQL = f"SELECT * {_MONTH}"
TRIPS_ON_DAY_SQL = f"SELECT count(*) AS n {_MONTH} AND CAST(tpep_pickup_datetime AS DATE) = DATE '2024-11-15'"
LONGEST_TRIP_HOURS_SQL = f"""
SELECT max((epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 3600.0)
       AS longest_trip_hours {_MONTH}
"""
