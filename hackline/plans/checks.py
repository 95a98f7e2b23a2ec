"""The project's data tests and the checks built around them.

The eleven data tests run against stored tables after a model build. The other
functions here are inspection queries for the same rules: offending keys,
codes and rows, listed so that a person can see what failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackline.functions.keys import KEY_COLUMNS
from hackline.operators import quality as Q
from hackline.operators.relational import lookup_side

ACCEPTED_VENDORS = [1, 2, 4]
ACCEPTED_PAYMENTS = [1, 2, 3, 4, 5, 6]
SERVICE_TYPES = ["Green", "Yellow"]


def outside(df: DataFrame, col: str, values: list) -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))


def fact_errors(fct_trips: DataFrame, dim_zones: DataFrame) -> list[Q.Check]:
    """The data tests that the fact table must pass before it is published."""
    return [
        Q.Check("fct_trips_trip_id_unique", Q.check_unique(fct_trips, "trip_id")),
        Q.Check("fct_trips_trip_id_not_null", Q.check_not_null(fct_trips, "trip_id")),
        Q.Check("fct_trips_service_type", outside(fct_trips, "service_type", SERVICE_TYPES)),
        Q.Check("fct_trips_pickup_location_id",
                Q.check_relationship(fct_trips, "pickup_location_id",
                                     lookup_side(dim_zones.select("locationid")), "locationid")),
    ]


def model_test_suite(spark: SparkSession, stg_green: DataFrame, stg_yellow: DataFrame,
                     dim_zones: DataFrame, fct_trips: DataFrame) -> DataFrame:
    """The eleven data tests, one row each: test, failures, severity, status."""
    checks = [
        Q.Check("stg_green_vendor_id", outside(stg_green, "vendor_id", ACCEPTED_VENDORS), "warn"),
        Q.Check("stg_green_payment_type", outside(stg_green, "payment_type", ACCEPTED_PAYMENTS), "warn"),
        Q.Check("stg_yellow_vendor_id", outside(stg_yellow, "vendor_id", ACCEPTED_VENDORS), "warn"),
        Q.Check("stg_yellow_payment_type", outside(stg_yellow, "payment_type", ACCEPTED_PAYMENTS), "warn"),
        Q.Check("dim_zones_locationid_unique", Q.check_unique(dim_zones, "locationid")),
        Q.Check("dim_zones_locationid_not_null", Q.check_not_null(dim_zones, "locationid")),
        *fact_errors(fct_trips, dim_zones),
        Q.Check("assert_positive_fare_amount", Q.check_positive(fct_trips, "fare_amount", "trip_id"), "warn"),
    ]
    return Q.quality_report(spark, checks)


def fact_keys(trips: DataFrame) -> DataFrame:
    """The key set of the fact table: one row per distinct trip key.

    Everything that depends only on key fields can use this instead of the
    full fact table; it is a partially aggregated distinct, not a sort.
    """
    return trips.select(*KEY_COLUMNS).distinct()


def duplicate_trip_keys(trips: DataFrame) -> DataFrame:
    """Keys with two or more staged rows, their row count and the services involved."""
    return (trips.groupBy(*KEY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sort_array(F.collect_set("service_type")).alias("services"))
            .where(F.col("n") > 1))


def trips_missing_passenger_count(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("passenger_count").isNull())
            .select("service_type", *KEY_COLUMNS, "payment_type", "payment_type_description"))


def _invalid_codes(stg_green: DataFrame, stg_yellow: DataFrame, col: str, accepted: list) -> DataFrame:
    tagged = (stg_green.select(F.lit("stg_green_tripdata").alias("model"), col)
              .unionByName(stg_yellow.select(F.lit("stg_yellow_tripdata").alias("model"), col)))
    return (tagged.where(F.col(col).isNotNull() & ~F.col(col).isin(accepted))
            .groupBy("model", col).agg(F.count(F.lit(1)).alias("n")))


def invalid_vendor_codes(stg_green: DataFrame, stg_yellow: DataFrame) -> DataFrame:
    return _invalid_codes(stg_green, stg_yellow, "vendor_id", ACCEPTED_VENDORS)


def invalid_payment_types(stg_green: DataFrame, stg_yellow: DataFrame) -> DataFrame:
    return _invalid_codes(stg_green, stg_yellow, "payment_type", ACCEPTED_PAYMENTS)


def orphan_pickup_zones(keys: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Fact keys whose non-NULL pickup zone is not in the dimension."""
    return Q.check_relationship(keys.select(*KEY_COLUMNS), "pickup_location_id",
                                lookup_side(dim_zones.select("locationid")), "locationid")


def nonpositive_fares(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("fare_amount") <= 0).select(*KEY_COLUMNS, "fare_amount")


def cross_service_key_collisions(trips: DataFrame) -> DataFrame:
    """Keys with at least one green and one yellow row, and the rows of each."""
    return (trips.groupBy(*KEY_COLUMNS)
            .agg(F.sum(F.when(F.col("service_type") == "Green", 1).otherwise(0)).cast("bigint").alias("green_rows"),
                 F.sum(F.when(F.col("service_type") == "Yellow", 1).otherwise(0)).cast("bigint").alias("yellow_rows"))
            .where((F.col("green_rows") > 0) & (F.col("yellow_rows") > 0)))


def source_freshness(sources: dict[str, DataFrame], as_of: str, warn_hours: float = 6,
                     error_hours: float = 12) -> DataFrame:
    """Per source: newest pickup, its age at ``as_of`` in hours, and the status."""
    parts = []
    for name, (df, ts_col) in sources.items():
        parts.append(Q.check_freshness(df.select(F.col(ts_col).alias("_ts")), "_ts", as_of,
                                       warn_hours, error_hours)
                     .select(F.lit(name).alias("source"), F.col("newest").alias("newest_pickup"),
                             "age_hours", "status"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REASONS = ["bad_payment", "bad_vendor", "no_vendor", "nonpositive_fare", "unknown_pickup_zone"]


def quarantine_reasons(raw: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``: the sorted names of the data rules each row breaks.

    The zone ids are a fixed lookup joined by broadcast when small; the trips
    are never shuffled.
    """
    ids = lookup_side(zone_ids.select(F.col("zone_id")).distinct())
    with_zone = raw.join(ids.withColumn("_known", F.lit(True)),
                         raw["pickup_location_id"] == ids["zone_id"], "left").drop("zone_id")
    v, p, fare, pu = (F.col("vendor_id"), F.col("payment_type"), F.col("fare_amount"),
                      F.col("pickup_location_id"))
    rules = {
        "bad_payment": p.isNotNull() & ~p.isin(ACCEPTED_PAYMENTS),
        "bad_vendor": v.isNotNull() & ~v.isin(ACCEPTED_VENDORS),
        "no_vendor": v.isNull(),
        "nonpositive_fare": fare <= 0,
        "unknown_pickup_zone": pu.isNotNull() & F.col("_known").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(F.coalesce(rules[r], F.lit(False)), F.lit(r)) for r in REASONS]),
                       lambda x: x.isNotNull())
    return with_zone.withColumn("reasons", reasons).drop("_known")


# -- reference SQL (DuckDB, over the models named in staging.MODEL_CTES) --------

_KEY = "vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id"
DUPLICATE_TRIP_KEYS_SQL = f"""
SELECT {_KEY}, count(*) AS n, list_sort(list(DISTINCT service_type)) AS services
FROM unioned GROUP BY ALL HAVING count(*) > 1
"""
MISSING_PASSENGER_COUNT_SQL = f"""
SELECT service_type, {_KEY}, payment_type, payment_type_description FROM unioned WHERE passenger_count IS NULL
"""
INVALID_VENDOR_CODES_SQL = """
SELECT model, vendor_id, count(*) AS n
FROM (SELECT 'stg_green_tripdata' AS model, vendor_id FROM stg_green
      UNION ALL SELECT 'stg_yellow_tripdata', vendor_id FROM stg_yellow)
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (1, 2, 4) GROUP BY 1, 2
"""
INVALID_PAYMENT_TYPES_SQL = """
SELECT model, payment_type, count(*) AS n
FROM (SELECT 'stg_green_tripdata' AS model, payment_type FROM stg_green
      UNION ALL SELECT 'stg_yellow_tripdata', payment_type FROM stg_yellow)
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 1, 2
"""
ORPHAN_PICKUP_ZONES_SQL = f"""
SELECT {_KEY} FROM fact_keys
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT locationid FROM dim)
"""
CROSS_SERVICE_COLLISIONS_SQL = f"""
SELECT {_KEY}, count(*) FILTER (WHERE service_type = 'Green') AS green_rows,
       count(*) FILTER (WHERE service_type = 'Yellow') AS yellow_rows
FROM unioned GROUP BY ALL HAVING green_rows > 0 AND yellow_rows > 0
"""
SOURCE_FRESHNESS_SQL = """
SELECT source, newest_pickup, age_hours,
       CASE WHEN age_hours > 12 THEN 'error' WHEN age_hours > 6 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT source, newest_pickup,
             (epoch_us(TIMESTAMP '2025-01-01 00:00:00') // 1000000 - epoch_us(newest_pickup) // 1000000) / 3600.0
             AS age_hours
      FROM (SELECT 'green_tripdata' AS source, max(lpep_pickup_datetime) AS newest_pickup FROM green_trips
            UNION ALL SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM raw_yellow))
"""
QUARANTINE_SQL = """
SELECT service, source_file, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
       dropoff_location_id, fare_amount, reasons
FROM (
  SELECT *, list_filter([
      CASE WHEN payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) THEN 'bad_payment' END,
      CASE WHEN vendor_id IS NOT NULL AND vendor_id NOT IN (1, 2, 4) THEN 'bad_vendor' END,
      CASE WHEN vendor_id IS NULL THEN 'no_vendor' END,
      CASE WHEN fare_amount <= 0 THEN 'nonpositive_fare' END,
      CASE WHEN pickup_location_id IS NOT NULL
                AND pickup_location_id NOT IN (SELECT CAST(LocationID AS INTEGER) FROM taxi_zones)
           THEN 'unknown_pickup_zone' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT 'green' AS service, source_file, CAST(VendorID AS BIGINT) AS vendor_id,
               lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
               PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
               CAST(payment_type AS DOUBLE) AS payment_type, fare_amount FROM green_trips
        UNION ALL
        SELECT 'yellow', source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
               PULocationID, DOLocationID, CAST(payment_type AS DOUBLE), fare_amount FROM raw_yellow))
WHERE len(reasons) > 0
"""
