"""Named jobs: each takes a session and a data root and returns a DataFrame.

A data root holds the raw deliveries (see ``hackline.plans.inputs``). Jobs
that store tables write them under the session's warehouse directory; jobs
that need scratch space (layout copies, stream checkpoints) take a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from hackline.functions.money import to_numeric
from hackline.operators.relational import lookup_side
from hackline.plans import batch, checks, deliveries, fleet, operations, reports, staging, yearly
from hackline.plans.inputs import TIME_COLUMNS, coerce_times, raw_trips, raw_zones, service_paths
from hackline.session import fresh_dir, use_wall_clock
from hackline.sources.files import align_by_name
from hackline.sources.layouts import files_for, measure, scan_rows_read, write_clustered, write_interleaved, write_shuffled
from hackline.sources.tables import create_view, ensure_namespace, replace_table

YEAR = 2024
YEAR_TABLE = "yellow_tripdata_2024"
BATCH_MONTH_FILE = "yellow_tripdata_2024-11.parquet"
BATCH_DAY = "2024-11-15"
RANGE_LO, RANGE_HI = "2024-03-01 00:00:00", "2024-03-15 00:00:00"
FRESHNESS_AS_OF = "2025-01-01 00:00:00"
MERGE_MONTH = "2024-12"
SHUFFLED_TABLE = "yellow_tripdata_non_partitioned"
CLUSTERED_TABLE = "yellow_tripdata_partitioned"
ZONE_TIME_TABLE = "yellow_tripdata_by_zone_and_time"
CLOSED_TABLE = "core.closed_trips"
LAYOUT_SEED = 42


# -- shared model chain ------------------------------------------------------

# Models built from one raw frame are plans that never change for it; the raw
# frames are themselves reused while their files are unchanged, so keying on
# the raw frame's identity reuses a plan exactly as long as it is current.
_MODEL_CACHE: dict[tuple, DataFrame] = {}


def _model(name: str, build, *inputs: DataFrame) -> DataFrame:
    key = (name, *[id(df) for df in inputs])
    if key not in _MODEL_CACHE:
        _MODEL_CACHE[key] = build(*inputs)
    return _MODEL_CACHE[key]


def staged_green(spark: SparkSession, root: str) -> DataFrame:
    use_wall_clock(spark)
    return _model("stage_green", staging.stage_green, raw_trips(spark, root, "green"))


def staged_yellow(spark: SparkSession, root: str) -> DataFrame:
    use_wall_clock(spark)
    return _model("stage_yellow", staging.stage_yellow, raw_trips(spark, root, "yellow"))


def unioned(spark: SparkSession, root: str) -> DataFrame:
    return _model("trips_unioned", staging.trips_unioned, staged_green(spark, root), staged_yellow(spark, root))


def facts(spark: SparkSession, root: str) -> DataFrame:
    return staging.trip_facts(unioned(spark, root))


def zones_dim(spark: SparkSession, root: str) -> DataFrame:
    return staging.zone_dimension(raw_zones(spark, root))


def keys(spark: SparkSession, root: str) -> DataFrame:
    """The fact table's key set: counts of deduplicated trips need nothing else."""
    return checks.fact_keys(unioned(spark, root))


def all_trip_paths(root: str) -> list[str]:
    return service_paths(root, "green") + service_paths(root, "yellow")


def raw_service_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row of both services in one shape: the fields the data rules test."""
    use_wall_clock(spark)
    parts = []
    for service in ("green", "yellow"):
        raw = raw_trips(spark, root, service)
        pickup, dropoff = TIME_COLUMNS[service]
        parts.append(raw.select(
            F.lit(service).alias("service"), F.col("source_file"),
            F.col("VendorID").cast("bigint").alias("vendor_id"),
            F.col(pickup).alias("pickup_datetime"), F.col(dropoff).alias("dropoff_datetime"),
            F.col("PULocationID").cast("int").alias("pickup_location_id"),
            F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
            F.col("payment_type").cast("double").alias("payment_type"),
            F.col("fare_amount").cast("double").alias("fare_amount")))
    return parts[0].unionByName(parts[1])


def whole_service_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row of both services with all its columns, beside the fields the data rules test."""
    use_wall_clock(spark)
    parts = []
    for service in ("green", "yellow"):
        pickup, dropoff = TIME_COLUMNS[service]
        parts.append(raw_trips(spark, root, service).select(
            F.lit(service).alias("service"), F.col("VendorID").cast("bigint").alias("vendor_id"),
            F.col(pickup).alias("pickup_datetime"), F.col(dropoff).alias("dropoff_datetime"),
            F.col("PULocationID").cast("int").alias("pickup_location_id"),
            F.col("DOLocationID").cast("int").alias("dropoff_location_id"), "*"))
    return align_by_name(parts)


def surcharge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a vendor, both services: pickup zone and time and the congestion surcharge."""
    use_wall_clock(spark)
    parts = []
    for service, label in (("green", "Green"), ("yellow", "Yellow")):
        raw = raw_trips(spark, root, service)
        pickup, _ = TIME_COLUMNS[service]
        parts.append(raw.where(F.col("VendorID").isNotNull()).select(
            F.lit(label).alias("service_type"),
            F.col("PULocationID").cast("int").alias("pickup_location_id"),
            F.col(pickup).alias("pickup_datetime"),
            to_numeric(F.col("congestion_surcharge")).alias("congestion_surcharge")))
    return parts[0].unionByName(parts[1])


def zone_ids(spark: SparkSession, root: str) -> DataFrame:
    return raw_zones(spark, root).select(F.col("LocationID").cast("int").alias("zone_id"))


def month_file_filter(month: str) -> F.Column:
    return F.col("source_file").isin(f"green_tripdata_{month}.parquet", f"yellow_tripdata_{month}.parquet")


def unioned_where(spark: SparkSession, root: str, keep) -> DataFrame:
    """Unioned staged trips of the raw rows that ``keep`` (a raw-row predicate) accepts."""
    use_wall_clock(spark)
    green = staging.stage_green(raw_trips(spark, root, "green").where(keep))
    yellow = staging.stage_yellow(raw_trips(spark, root, "yellow").where(keep))
    return staging.trips_unioned(green, yellow)


def reported_trips(spark: SparkSession, root: str) -> DataFrame:
    """Unioned staged trips with the monthly file that each came in."""
    use_wall_clock(spark)
    kept = ("source_file",)
    return staging.trips_unioned(staging.stage_green(raw_trips(spark, root, "green"), keep=kept),
                                 staging.stage_yellow(raw_trips(spark, root, "yellow"), keep=kept))


def year_rows(spark: SparkSession, root: str) -> DataFrame:
    use_wall_clock(spark)
    return yearly.year_rows(raw_trips(spark, root, "yellow"), YEAR)


def batch_month(spark: SparkSession, root: str) -> DataFrame:
    """The month file of the batch questions, as stored (newer yellow format)."""
    use_wall_clock(spark)
    return batch.month_rows(spark.read.parquet(service_paths(root, "yellow")[-1]), BATCH_MONTH_FILE)


# -- models ------------------------------------------------------------------

def stage_green(spark: SparkSession, root: str) -> DataFrame:
    """Green staging, exposed as the view ``stg_green_tripdata``."""
    return create_view(staged_green(spark, root), "stg_green_tripdata")


def stage_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Yellow staging over both formats, exposed as the view ``stg_yellow_tripdata``."""
    return create_view(staged_yellow(spark, root), "stg_yellow_tripdata")


def trips_unioned(spark: SparkSession, root: str) -> DataFrame:
    """Both services' staged rows tagged with their service, stored as ``int_trips_unioned``."""
    return replace_table(unioned(spark, root), "int_trips_unioned")


def zone_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension, stored as ``dim_zones``, over the typed lookup stored as ``taxi_zone_lookup``."""
    lookup = raw_zones(spark, root).withColumn("LocationID", F.col("LocationID").cast("int"))
    return replace_table(staging.zone_dimension(replace_table(lookup, operations.ZONE_SEED)), "dim_zones")


def trip_facts(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated trip fact table, stored as ``core.fct_trips``."""
    ensure_namespace(spark, "core")
    return replace_table(facts(spark, root), "core.fct_trips")


def enrich_trips_with_zones(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys with pickup and drop-off borough, zone and service zone."""
    return staging.enrich_with_zones(facts(spark, root), zones_dim(spark, root))


# -- yearly load and its questions ------------------------------------------

def load_yellow_year(spark: SparkSession, root: str) -> DataFrame:
    """Load, audit and publish ``yellow_tripdata_2024``; returns the published table."""
    use_wall_clock(spark)
    result = yearly.load_year(spark, service_paths(root, "yellow"), YEAR, YEAR_TABLE,
                              prepare=coerce_times("yellow"))
    if not result.published:
        raise RuntimeError(f"load of {YEAR} was rejected: {result.profile}")
    return spark.table(YEAR_TABLE)


def yellow_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return yearly.load_profile(year_rows(spark, root))


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    return yearly.zero_fare_count(year_rows(spark, root))


def vendors_in_dropoff_range(spark: SparkSession, root: str) -> DataFrame:
    return yearly.vendors_in_range(year_rows(spark, root), RANGE_LO, RANGE_HI)


def surcharge_totals_by_month(spark: SparkSession, root: str) -> DataFrame:
    return yearly.surcharge_totals_by_month(year_rows(spark, root))


def longest_trips_top_k(spark: SparkSession, root: str) -> DataFrame:
    return yearly.longest_trips_top_k(year_rows(spark, root), 10)


# -- one-month batch questions ----------------------------------------------

def trips_on_day(spark: SparkSession, root: str) -> DataFrame:
    return batch.trips_on_day(batch_month(spark, root), BATCH_DAY)


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    return batch.longest_trip_hours(batch_month(spark, root))


def least_frequent_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    return batch.least_frequent_zone(batch_month(spark, root), raw_zones(spark, root))


def repartition_month(spark: SparkSession, root: str) -> DataFrame:
    """The batch month rewritten as four Parquet files in a fresh folder, read back."""
    return batch.write_repartitioned(batch_month(spark, root), fresh_dir(spark, "repartition_month"), 4)


def batch_questions_report(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the month as four files, then answer the three questions from that copy."""
    month = repartition_month(spark, root)
    return batch.batch_report(month, raw_zones(spark, root), BATCH_DAY)


# -- deliveries ----------------------------------------------------------------

def ingest_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every green monthly file loaded by name into ``raw.green_tripdata``, names upper-cased."""
    use_wall_clock(spark)
    return deliveries.ingest_service(spark, service_paths(root, "green"), "green_tripdata",
                                     prepare=coerce_times("green"))


def ingest_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Both yellow formats loaded by name into ``raw.yellow_tripdata``, names upper-cased."""
    use_wall_clock(spark)
    return deliveries.ingest_service(spark, service_paths(root, "yellow"), "yellow_tripdata",
                                     prepare=coerce_times("yellow"))


def land_raw_trip_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row lands as one object in ``raw.landed_trips``; typed columns are read back from there."""
    use_wall_clock(spark)
    paths = {"Green": service_paths(root, "green"), "Yellow": service_paths(root, "yellow")}
    return deliveries.trips_from_objects(*deliveries.land_objects(spark, paths, "raw.landed_trips"))


def infer_trip_file_schema(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.file_schema_report(spark, all_trip_paths(root))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.column_null_profile(spark, all_trip_paths(root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.exact_duplicate_rows(spark, all_trip_paths(root))


def late_arriving_rows(spark: SparkSession, root: str) -> DataFrame:
    use_wall_clock(spark)
    parts = [deliveries.late_arriving_rows(raw_trips(spark, root, s), TIME_COLUMNS[s][0])
             for s in ("green", "yellow")]
    return parts[0].unionByName(parts[1])


def monthly_file_coverage(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.monthly_file_coverage(
        {s: raw_trips(spark, root, s) for s in ("green", "yellow")}, YEAR)


def delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.delivery_drift({s: raw_trips(spark, root, s) for s in ("green", "yellow")})


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Load both services, store the staged trips and the facts, and account for every delivered row."""
    green, yellow = ingest_green_trips(spark, root), ingest_yellow_trips(spark, root)
    staged = replace_table(staging.trips_unioned(staging.stage_green(green), staging.stage_yellow(yellow)),
                           "int_trips_unioned")
    ensure_namespace(spark, "core")
    kept = replace_table(staging.trip_facts(staged), "core.fct_trips")
    delivered = [df.select(F.col("VENDORID").cast("bigint").alias("vendor_id"),
                           F.col(TIME_COLUMNS[service][0].upper()).alias("pickup_datetime"))
                 for service, df in (("green", green), ("yellow", yellow))]
    return operations.reconcile_load(delivered[0].unionByName(delivered[1]), staged, kept)


# -- data tests and inspections ------------------------------------------------

def trip_model_build(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, stage, union, deduplicate, write the dimension and report the eleven data tests."""
    use_wall_clock(spark)
    return operations.build_trip_models(raw_trips(spark, root, "green"), raw_trips(spark, root, "yellow"),
                                        raw_zones(spark, root))


def duplicate_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_trip_keys(unioned(spark, root))


def trips_missing_passenger_count(spark: SparkSession, root: str) -> DataFrame:
    return checks.trips_missing_passenger_count(unioned(spark, root))


def invalid_vendor_codes(spark: SparkSession, root: str) -> DataFrame:
    return checks.invalid_vendor_codes(staged_green(spark, root), staged_yellow(spark, root))


def invalid_payment_types(spark: SparkSession, root: str) -> DataFrame:
    return checks.invalid_payment_types(staged_green(spark, root), staged_yellow(spark, root))


def orphan_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return checks.orphan_pickup_zones(keys(spark, root), zones_dim(spark, root))


def nonpositive_fares(spark: SparkSession, root: str) -> DataFrame:
    return checks.nonpositive_fares(facts(spark, root))


def cross_service_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return checks.cross_service_key_collisions(unioned(spark, root))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    use_wall_clock(spark)
    return checks.source_freshness(
        {"green_tripdata": (raw_trips(spark, root, "green"), TIME_COLUMNS["green"][0]),
         "yellow_tripdata": (raw_trips(spark, root, "yellow"), TIME_COLUMNS["yellow"][0])},
        FRESHNESS_AS_OF)


def quarantine_invalid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a data rule, with their reasons; clean rows go to ``trips_clean``."""
    out = operations.split_quarantine(whole_service_rows(spark, root), zone_ids(spark, root),
                                      "trips_clean", "trips_quarantine")
    return out.select("service", "source_file", "vendor_id", "pickup_datetime", "dropoff_datetime",
                      "pickup_location_id", "dropoff_location_id", "fare_amount", "reasons")


def merge_month_into_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store the facts without the merge month by pickup month, then upsert the month in place."""
    ensure_namespace(spark, "core")
    month = month_file_filter(MERGE_MONTH)
    operations.store_facts_by_month(unioned_where(spark, root, ~month), "core.fct_trips")
    return operations.upsert_month(spark, "core.fct_trips", unioned_where(spark, root, month)).drop("pickup_month")


def close_month(spark: SparkSession, root: str, month: str = MERGE_MONTH) -> DataFrame:
    """Publish the facts of all other files, then take in the files of ``month`` and report what changed."""
    ensure_namespace(spark, "core")
    here, zones, trips = month_file_filter(month), zones_dim(spark, root), reported_trips(spark, root)
    placed = trips.where(~here).drop("source_file").join(
        lookup_side(zones.select(F.col("locationid").alias("pickup_location_id"))), "pickup_location_id", "left_semi")
    operations.store_facts_by_month(placed, CLOSED_TABLE)
    return operations.close_month(CLOSED_TABLE, "core.held_back_trips", raw_service_rows(spark, root).where(here), trips.where(here), zones)


def recover_merged_facts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each pickup month while the merged fact table is dropped, restored, cloned and its clone is cut."""
    merge_month_into_facts(spark, root)
    return operations.recover_facts(spark, "core.fct_trips", "core.fct_trips_clone", int(MERGE_MONTH.replace("-", "")))


# -- layouts and table lifecycle -----------------------------------------------

def write_shuffled_layout(spark: SparkSession, root: str) -> DataFrame:
    return write_shuffled(year_rows(spark, root), SHUFFLED_TABLE, seed=LAYOUT_SEED)


def write_clustered_layout(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    return write_clustered(year_rows(spark, root), CLUSTERED_TABLE, "tpep_dropoff_datetime",
                           "dropoff_date", files)


def compare_layouts(spark: SparkSession, root: str) -> DataFrame:
    """The drop-off range question on both layouts; rows each scan read go to ``layout_scan_rows``."""
    layouts = {"shuffled": (write_shuffled_layout(spark, root), None),
               "clustered": (write_clustered_layout(spark, root), "dropoff_date")}
    answers, reads = [], []
    for layout, (table, date_col) in layouts.items():
        answer = yearly.vendors_in_range(table, RANGE_LO, RANGE_HI, date_col=date_col)
        rows = answer.collect()
        reads.append((layout, scan_rows_read(answer), len(rows)))
        answers.append(answer.select(F.lit(layout).alias("layout"), "VendorID"))
    replace_table(spark.createDataFrame(reads, "layout string, rows_read bigint, vendors bigint"),
                  "layout_scan_rows")
    return answers[0].unionByName(answers[1])


def write_zone_time_layout(spark: SparkSession, root: str) -> DataFrame:
    """The year table by pickup zone and drop-off time together; rows read by range questions go to ``zone_time_scan_rows``."""
    # Parquet statistics of times without a zone are not used to skip rows; those of dates are.
    zone, period = F.col("PULocationID").between(130, 140), F.col("dropoff_date").between("2024-03-01", "2024-03-31")
    dated = year_rows(spark, root).withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    columns = ["PULocationID", "tpep_dropoff_datetime"]
    measured = measure(dated, columns)  # both tables hold these rows, so one count serves both
    clustered = write_clustered_layout(spark, root, files_for(measured["rows"]))
    stored = write_interleaved(dated, ZONE_TIME_TABLE, columns, measured=measured)
    reads = []
    for layout, question, rows in [("zone and time", "zone", stored.where(zone)), ("zone and time", "period", stored.where(period)),
                                   ("zone and time", "both", stored.where(zone & period)),
                                   ("time", "both", clustered.where(zone & period))]:
        counted = rows.agg(F.count(F.lit(1)).alias("n"))
        found = counted.collect()[0][0]
        reads.append((layout, question, scan_rows_read(counted), found))
    replace_table(spark.createDataFrame(reads, "layout string, question string, rows_read bigint, rows_found bigint"), "zone_time_scan_rows")
    return stored.drop("dropoff_date")


def restore_dropped_table(spark: SparkSession, root: str) -> DataFrame:
    load_yellow_year(spark, root)
    return operations.restore_after_drop(spark, YEAR_TABLE)


def clone_table(spark: SparkSession, root: str) -> DataFrame:
    load_yellow_year(spark, root)
    return operations.clone_and_replace(spark, YEAR_TABLE, YEAR_TABLE + "_clone")


# -- reports -------------------------------------------------------------------

def daily_trips_by_service(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_trips_by_service(unioned(spark, root))


def monthly_revenue_by_service(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue_by_service(unioned(spark, root))


def hourly_pickups_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_pickups_by_zone(keys(spark, root))


def zone_to_zone_flows(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_to_zone_flows(keys(spark, root))


def top_pickup_zones_per_borough(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_pickup_zones_per_borough(keys(spark, root), zones_dim(spark, root))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_mix_by_month(unioned(spark, root))


def tip_rate_by_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.tip_rate_by_pickup_zone(unioned(spark, root))


def trip_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.trip_duration_percentiles(unioned(spark, root))


def idle_zones(spark: SparkSession, root: str) -> DataFrame:
    return reports.idle_zones(keys(spark, root), zones_dim(spark, root))


def vendor_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendor_monthly_share(keys(spark, root))


def airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.airport_trip_summary(keys(spark, root), zones_dim(spark, root))


def rolling_7day_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_7day_trips(keys(spark, root))


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_over_month_growth(unioned(spark, root))


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_hour_heatmap(keys(spark, root))


def trip_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.trip_distance_histogram(unioned(spark, root))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.borough_flow_matrix(keys(spark, root), zones_dim(spark, root))


def fare_per_mile_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.fare_per_mile_by_zone(unioned(spark, root))


def service_zone_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.service_zone_mix(keys(spark, root), zones_dim(spark, root))


def fare_zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.fare_zscore_outliers(unioned(spark, root))


def trips_by_rate_code(spark: SparkSession, root: str) -> DataFrame:
    return reports.trips_by_rate_code(unioned(spark, root))


def store_and_forward_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_and_forward_share(unioned(spark, root))


def zone_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_name_collisions(zones_dim(spark, root))


def tip_share_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.tip_share_by_payment_type(unioned(spark, root))


def trip_speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.trip_speed_outliers(unioned(spark, root))


def shared_ride_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.shared_ride_share(unioned(spark, root))


def unexplained_totals(spark: SparkSession, root: str) -> DataFrame:
    """Accounting check of every delivered row, both services."""
    raw = align_by_name([raw_trips(spark, root, service) for service in ("green", "yellow")])
    return reports.unexplained_totals(raw)


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    return fleet.peak_trips_in_progress(keys(spark, root))


def trip_gap_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    return fleet.trip_gap_by_vendor(keys(spark, root))


def yellow_supply_at_green_pickup(spark: SparkSession, root: str) -> DataFrame:
    return fleet.yellow_supply_at_green_pickup(unioned(spark, root))


def overlapping_trips_by_route(spark: SparkSession, root: str) -> DataFrame:
    return fleet.overlapping_trips_by_route(keys(spark, root))


def fastest_zone_routes(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fastest_zone_routes(keys(spark, root), zones_dim(spark, root))


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_subtotals(unioned(spark, root), zones_dim(spark, root))


def disputed_trip_amounts(spark: SparkSession, root: str) -> DataFrame:
    return reports.disputed_trip_amounts(reported_trips(spark, root))


def service_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.service_share_by_zone(unioned(spark, root))


def congestion_surcharge_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return reports.congestion_surcharge_by_borough(surcharge_rows(spark, root), zones_dim(spark, root))
