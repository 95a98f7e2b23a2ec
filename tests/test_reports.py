"""Report rules on small built rows: speed flags and the service a deduplicated trip keeps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hackline.plans import jobs, reports, staging

_SCHEMA = ("service_type string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
           "pickup_location_id int, dropoff_location_id int, trip_distance decimal(18,2)")


def _t(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 10, minute, second)


def test_speed_outliers_flag_only_impossible_rows(spark):
    # Made-up trips for the test: an ordinary ride, a fast one, a zero-length
    # and a backwards ride with distance, and rows with no distance or no time.
    rows = [
        ("Yellow", 1, _t(0), _t(30), 1, 2, Decimal("5.00")),     # 10 mph: kept out
        ("Yellow", 1, _t(0), _t(1), 1, 2, Decimal("3.00")),      # 180 mph: flagged
        ("Green", 2, _t(5), _t(5), 3, 4, Decimal("0.50")),       # no time: flagged, mph NULL
        ("Green", 2, _t(9), _t(8), 3, 4, Decimal("1.00")),       # ends before it starts: flagged
        ("Green", 2, _t(5), _t(5), 3, 4, Decimal("0.00")),       # no distance: kept out
        ("Green", 2, None, _t(5), 3, 4, Decimal("9.00")),        # no pickup time: kept out
        ("Yellow", 1, _t(0), _t(0, 36), 5, 6, Decimal("1.00")),  # exactly 100 mph: kept out
        ("Yellow", 1, _t(0), _t(0, 36), 5, 6, None),             # no distance: kept out
    ]
    got = reports.trip_speed_outliers(spark.createDataFrame(rows, _SCHEMA)).collect()
    flagged = sorted((r["trip_distance"], r["duration_seconds"], r["mph"]) for r in got)
    assert flagged == [(Decimal("0.50"), 0, None), (Decimal("1.00"), -60, None),
                       (Decimal("3.00"), 60, 180.0)]


def test_service_share_counts_each_trip_once_under_its_kept_service(spark, odd_root):
    unioned = jobs.unioned(spark, odd_root)
    facts = staging.trip_facts(unioned)
    # Brute force: the fact table's own service per trip, counted per zone and month.
    want = (facts.groupBy("pickup_location_id", F.date_format("pickup_datetime", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("service_type") == "Green").alias("green_trips")))
    got = reports.service_share_by_zone(unioned).select("pickup_location_id", "month", "trips", "green_trips")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_surcharge_totals_keep_every_row_with_a_vendor(spark, odd_root):
    rows = jobs.surcharge_rows(spark, odd_root)
    report = jobs.congestion_surcharge_by_borough(spark, odd_root)
    totals = report.agg(F.sum("trips"), F.sum("surcharge_sum")).first()
    direct = rows.agg(F.count(F.lit(1)), F.sum("congestion_surcharge")).first()
    assert tuple(totals) == tuple(direct)


def test_unexplained_totals_over_made_up_rows(spark):
    nan = float("nan")
    rows = [("a", 10.0, 1.005, 11.01), ("a", 10.0, None, 9.5), ("a", nan, 1.0, 1.0), ("a", 5.0, 1.0, None), ("b", 1.0, 1.0, nan)]
    raw = spark.createDataFrame(rows, "source_file string, fare_amount double, Airport_fee double, total_amount double")
    got = {r[0]: (r[1], r[2], r[3], str(r[4])) for r in reports.unexplained_totals(raw).collect()}
    assert got == {"a": (4, 1, 1, "-0.50"), "b": (1, 1, 0, "0.00")}
