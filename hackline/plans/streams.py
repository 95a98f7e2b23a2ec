"""Streaming jobs over a landing folder of trip files.

Each job reads the deliveries that have landed under a data root as streams
(one per delivery format), runs to catch up with everything present, and
returns its stored result. State, the record of files already taken and the
output live in one folder per job and data root under the session's
checkpoint directory. Running a job again resumes it: files taken before add
nothing, and new files add only their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackline.functions.keys import KEY_COLUMNS
from hackline.plans import checks, staging, yearly
from hackline.plans.inputs import LANDED_FORMATS, TIME_COLUMNS, coerce_times
from hackline.session import lasting_dir, use_wall_clock
from hackline.sources.tables import register_table
from hackline.streaming import landed, quiet

YEAR = 2024


def landed_raw(spark: SparkSession, root: str, service: str) -> DataFrame:
    """A service's landed files as one stream, times as timestamps."""
    use_wall_clock(spark)
    return landed.landed_files(spark, root, LANDED_FORMATS[service], prepare=coerce_times(service))


def landed_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows of both services, tagged with their service, as they land."""
    return staging.trips_unioned(staging.stage_green(landed_raw(spark, root, "green")),
                                 staging.stage_yellow(landed_raw(spark, root, "yellow")))


def _dated_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows for windows that close: no far-off pickups, and all that has landed at once,
    so that one format's later months cannot close the windows of another's earlier ones."""
    use_wall_clock(spark)
    green, yellow = (landed.within_file_month(
        landed.landed_files(spark, root, LANDED_FORMATS[s], coerce_times(s), batch_bytes=None), TIME_COLUMNS[s][0])
        for s in ("green", "yellow"))
    return staging.trips_unioned(staging.stage_green(green), staging.stage_yellow(yellow))


def _folders(spark: SparkSession, root: str, purpose: str) -> tuple[str, str]:
    base = lasting_dir(spark, purpose, root)
    return f"{base}/out", f"{base}/checkpoint"


def incremental_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Append each landed yellow file's repaired rows once to ``yellow_tripdata_2024_incremental``."""
    out, ckpt = _folders(spark, root, "incremental_file_load")
    rows = yearly.year_rows(landed_raw(spark, root, "yellow"), YEAR)
    landed.append_to_folder(rows, out, ckpt)
    register_table(spark, "yellow_tripdata_2024_incremental", out)
    return spark.table("yellow_tripdata_2024_incremental")


def stream_trip_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, root, "stream_trip_counts_by_hour")
    return landed.running_totals(landed.trip_counts_by_hour(landed_staged(spark, root)), out, ckpt)


def stream_windowed_counts_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, root, "stream_windowed_counts")
    return landed.append_to_folder(landed.windowed_counts(_dated_staged(spark, root)), out, ckpt)


def stream_dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, root, "stream_dedup_trips")
    cols = [*KEY_COLUMNS, "service_type", "fare_amount", "total_amount"]
    return landed.append_to_folder(landed.first_of_each_key(landed_staged(spark, root), KEY_COLUMNS, cols),
                                   out, ckpt, large_state=True)


def vendor_busy_periods(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken spells of pickups per vendor and zone, kept right as files land."""
    out, ckpt = _folders(spark, root, "vendor_busy_periods")
    return landed.running_totals(landed.busy_periods(landed_staged(spark, root)), out, ckpt)


def pair_service_reports(spark: SparkSession, root: str) -> DataFrame:
    """Trips that both services report, paired as soon as both reports have landed."""
    use_wall_clock(spark)
    out, ckpt = _folders(spark, root, "pair_service_reports")
    # Everything new at once: the inputs hold several months each, and no format may run ahead of another.
    green, yellow = (stage(landed.landed_files(spark, root, LANDED_FORMATS[s], coerce_times(s), batch_bytes=None), keep=("source_file",))
                     for s, stage in (("green", staging.stage_green), ("yellow", staging.stage_yellow)))
    return landed.append_to_folder(landed.paired_reports(green, yellow, KEY_COLUMNS), out, ckpt, large_state=True, closing_batch=False)


def _landed_rule_fields(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for service in ("green", "yellow"):
        raw = landed_raw(spark, root, service)
        parts.append(raw.select(
            "source_file", F.col("VendorID").cast("bigint").alias("vendor_id"),
            F.col("payment_type").cast("double").alias("payment_type"),
            F.col("fare_amount").cast("double").alias("fare_amount")))
    return parts[0].unionByName(parts[1])


def stream_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, root, "stream_quality_monitor")
    totals = landed.quality_counts(_landed_rule_fields(spark, root), checks.ACCEPTED_VENDORS,
                                   checks.ACCEPTED_PAYMENTS)
    return landed.running_totals(totals, out, ckpt)


def stream_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, root, "stream_zone_revenue")
    return landed.running_totals(landed.zone_revenue(landed_staged(spark, root)), out, ckpt)


def quiet_zone_alerts(feed: DataFrame, folder: str, limit: str = "60 minutes") -> DataFrame:
    """Append an alert for each zone that had no pickup for ``limit``; returns all alerts so far.

    ``feed`` is a stream of trips in order of pickup. Its state and output are kept in ``folder``.
    """
    alerts = quiet.silences(feed, "pickup_location_id", "pickup_datetime", limit)
    return landed.append_to_folder(alerts.withColumnsRenamed({"last": "last_pickup", "alert": "alert_at"}),
                                   f"{folder}/out", f"{folder}/checkpoint", large_state=True)


# -- reference SQL (DuckDB, over the models named in staging.MODEL_CTES) --------
# What each running total equals once every landed file has been processed.

TRIP_COUNTS_BY_HOUR_SQL = """
SELECT service_type, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
FROM unioned GROUP BY 1, 2
"""
ZONE_REVENUE_SQL = """
SELECT pickup_location_id, count(*) AS trips, sum(total_amount) AS revenue FROM unioned GROUP BY 1
"""
BUSY_PERIODS_SQL = """
, starts AS (SELECT vendor_id, pickup_location_id, pickup_datetime AS t,
                    CAST(coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, true) AS INT) AS starts
             FROM unioned WINDOW w AS (PARTITION BY vendor_id, pickup_location_id ORDER BY pickup_datetime)),
periods AS (SELECT *, sum(starts) OVER (PARTITION BY vendor_id, pickup_location_id ORDER BY t) AS period FROM starts)
SELECT vendor_id, pickup_location_id, min(t) AS period_start, max(t) AS period_end, count(*) AS trips
FROM periods GROUP BY vendor_id, pickup_location_id, period
"""
PAIRED_REPORTS_SQL = """
SELECT g.VendorID AS vendor_id, g.lpep_pickup_datetime AS pickup_datetime, g.lpep_dropoff_datetime AS dropoff_datetime,
       g.PULocationID AS pickup_location_id, g.DOLocationID AS dropoff_location_id, g.source_file AS green_file,
       y.source_file AS yellow_file, CAST(g.total_amount AS DECIMAL(18,2)) AS green_total,
       CAST(y.total_amount AS DECIMAL(18,2)) AS yellow_total
FROM green_trips g JOIN raw_yellow y
  ON g.VendorID = y.VendorID AND g.lpep_pickup_datetime = y.tpep_pickup_datetime
 AND g.lpep_dropoff_datetime = y.tpep_dropoff_datetime AND g.PULocationID = y.PULocationID AND g.DOLocationID = y.DOLocationID
 AND abs(date_diff('month', strptime(regexp_extract(g.source_file, '[0-9]{4}-[0-9]{2}'), '%Y-%m'),
                            strptime(regexp_extract(y.source_file, '[0-9]{4}-[0-9]{2}'), '%Y-%m'))) <= 1
"""
QUALITY_COUNTS_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE vendor_id IS NULL) AS no_vendor,
       count(*) FILTER (WHERE vendor_id NOT IN (1, 2, 4)) AS bad_vendor,
       count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS bad_payment,
       count(*) FILTER (WHERE fare_amount <= 0) AS nonpositive_fare
FROM (SELECT source_file, VendorID AS vendor_id, CAST(payment_type AS DOUBLE) AS payment_type, fare_amount
      FROM green_trips
      UNION ALL SELECT source_file, VendorID, CAST(payment_type AS DOUBLE), fare_amount FROM raw_yellow)
GROUP BY 1
"""
