"""Reference SQL for queries whose result plain SQL can state.

Each statement runs in DuckDB over the raw inputs registered as views under
their table names (``green_trips``, ``yellow_trips``, ``yellow_trips_v2``,
``taxi_zones``) and returns what the matching job returns, so tests can
compare a job with an independent statement of its meaning. The statements
live beside the code of their jobs; this module only prefixes the shared
model definitions and names them by job.
"""

from hackline.plans import batch, checks, deliveries, fleet, operations, reports, staging, streams, yearly


def _with_models(select: str) -> str:
    return f"WITH {staging.MODEL_CTES.strip()}\n{select.strip()}"


_BY_JOB = {
    "stage_green": staging.STAGED_GREEN_SQL,
    "stage_yellow": staging.STAGED_YELLOW_SQL,
    "trips_unioned": staging.TRIPS_UNIONED_SQL,
    "zone_dimension": staging.ZONE_DIMENSION_SQL,
    "enrich_trips_with_zones": staging.ENRICHED_FACT_KEYS_SQL,
    "load_yellow_year": yearly.YEAR_ROWS_SQL,
    "incremental_file_load": yearly.YEAR_ROWS_SQL,
    "write_shuffled_layout": yearly.YEAR_ROWS_SQL,
    "write_zone_time_layout": yearly.YEAR_ROWS_SQL,
    "yellow_load_profile": yearly.LOAD_PROFILE_SQL,
    "zero_fare_count": yearly.ZERO_FARE_COUNT_SQL,
    "vendors_in_dropoff_range": yearly.VENDORS_IN_RANGE_SQL,
    "surcharge_totals_by_month": yearly.SURCHARGE_TOTALS_SQL,
    "longest_trips_top_k": yearly.LONGEST_TRIPS_SQL,
    "trips_on_day": batch.TRIPS_ON_DAY_SQL,
    "longest_trip_hours": batch.LONGEST_TRIP_HOURS_SQL,
    "repartition_month": batch.MONTH_ROWS_SQL,
    "ingest_green_trips": deliveries.INGESTED_GREEN_SQL,
    "ingest_yellow_trips": deliveries.INGESTED_YELLOW_SQL,
    "late_arriving_rows": deliveries.LATE_ARRIVING_ROWS_SQL,
    "exact_duplicate_rows": deliveries.EXACT_DUPLICATE_ROWS_SQL,
    "monthly_file_coverage": deliveries.MONTHLY_FILE_COVERAGE_SQL,
    "delivery_drift": deliveries.DELIVERY_DRIFT_SQL,
    "load_reconciliation": operations.LOAD_RECONCILIATION_SQL,
    "close_month": operations.MONTH_CLOSE_SQL,
    "recover_merged_facts": operations.RECOVERED_FACTS_SQL,
    "yellow_supply_at_green_pickup": fleet.YELLOW_SUPPLY_SQL,
    "overlapping_trips_by_route": fleet.ROUTE_OVERLAPS_SQL,
    "revenue_subtotals": reports.REVENUE_SUBTOTALS_SQL,
    "peak_trips_in_progress": fleet.PEAK_TRIPS_SQL,
    "trip_gap_by_vendor": fleet.TRIP_GAP_SQL,
    "duplicate_trip_keys": checks.DUPLICATE_TRIP_KEYS_SQL,
    "trips_missing_passenger_count": checks.MISSING_PASSENGER_COUNT_SQL,
    "invalid_vendor_codes": checks.INVALID_VENDOR_CODES_SQL,
    "invalid_payment_types": checks.INVALID_PAYMENT_TYPES_SQL,
    "orphan_pickup_zones": checks.ORPHAN_PICKUP_ZONES_SQL,
    "cross_service_key_collisions": checks.CROSS_SERVICE_COLLISIONS_SQL,
    "source_freshness": checks.SOURCE_FRESHNESS_SQL,
    "quarantine_invalid_trips": checks.QUARANTINE_SQL,
    "daily_trips_by_service": reports.DAILY_TRIPS_SQL,
    "monthly_revenue_by_service": reports.MONTHLY_REVENUE_SQL,
    "hourly_pickups_by_zone": reports.HOURLY_PICKUPS_SQL,
    "zone_to_zone_flows": reports.ZONE_FLOWS_SQL,
    "top_pickup_zones_per_borough": reports.TOP_PICKUP_ZONES_SQL,
    "payment_mix_by_month": reports.PAYMENT_MIX_SQL,
    "tip_rate_by_pickup_zone": reports.TIP_RATE_SQL,
    "trip_duration_percentiles": reports.DURATION_PERCENTILES_SQL,
    "idle_zones": reports.IDLE_ZONES_SQL,
    "vendor_monthly_share": reports.VENDOR_SHARE_SQL,
    "airport_trip_summary": reports.AIRPORT_SUMMARY_SQL,
    "rolling_7day_trips": reports.ROLLING_7DAY_SQL,
    "month_over_month_growth": reports.MONTH_OVER_MONTH_SQL,
    "weekday_hour_heatmap": reports.WEEKDAY_HOUR_SQL,
    "trip_distance_histogram": reports.DISTANCE_HISTOGRAM_SQL,
    "borough_flow_matrix": reports.BOROUGH_FLOWS_SQL,
    "fare_per_mile_by_zone": reports.FARE_PER_MILE_SQL,
    "service_zone_mix": reports.SERVICE_ZONE_MIX_SQL,
    "fare_zscore_outliers": reports.FARE_ZSCORE_SQL,
    "trips_by_rate_code": reports.RATE_CODE_SQL,
    "store_and_forward_share": reports.STORE_AND_FORWARD_SQL,
    "zone_name_collisions": reports.ZONE_NAME_COLLISIONS_SQL,
    "tip_share_by_payment_type": reports.TIP_SHARE_SQL,
    "trip_speed_outliers": reports.SPEED_OUTLIERS_SQL,
    "shared_ride_share": reports.SHARED_RIDE_SQL,
    "service_share_by_zone": reports.SERVICE_SHARE_SQL,
    "congestion_surcharge_by_borough": reports.CONGESTION_SURCHARGE_SQL,
    "stream_trip_counts_by_hour": streams.TRIP_COUNTS_BY_HOUR_SQL,
    "stream_zone_revenue": streams.ZONE_REVENUE_SQL,
    "vendor_busy_periods": streams.BUSY_PERIODS_SQL,
    "pair_service_reports": streams.PAIRED_REPORTS_SQL,
    "stream_quality_monitor": streams.QUALITY_COUNTS_SQL,
}

REFERENCE_SQL: dict[str, str] = {name: _with_models(sql) for name, sql in _BY_JOB.items()}
