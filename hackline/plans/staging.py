"""Staging, union, fact and dimension models.

``trip_facts(trips_unioned(stage_green(g), stage_yellow(y)))`` is one Catalyst
plan: the staging casts are projections fused into the scans, the union is
free, and the fact table costs a single shuffle on the trip key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, TimestampNTZType, TimestampType

from hackline.functions.codes import payment_description, vendor_name
from hackline.functions.keys import KEY_COLUMNS, surrogate_key
from hackline.functions.money import to_integer, to_numeric
from hackline.functions.text import replace_text
from hackline.functions.time import to_wall_timestamp
from hackline.operators.relational import fits_broadcast

#: Staged columns, in order.
STAGED_COLUMNS = [
    "vendor_id", "vendor_name", "ratecode_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]
MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]
FACT_COLUMNS = ["trip_id"] + [c for c in STAGED_COLUMNS if c != "vendor_name"] + ["service_type"]


def _field(df: DataFrame, name: str):
    """Column of ``df`` named ``name`` ignoring case, with its type."""
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return F.col(f"`{f.name}`"), f.dataType
    raise KeyError(name)


def _int(df: DataFrame, name: str):
    col, dtype = _field(df, name)
    return to_integer(col, dtype)


def _stage(raw: DataFrame, pickup: str, dropoff: str, trip_type, ehail_fee, scale: int, keep: tuple[str, ...]) -> DataFrame:
    vendor, _ = _field(raw, "VendorID")
    payment, _ = _field(raw, "payment_type")
    money = {}
    for name in MONEY_COLUMNS:
        if name == "ehail_fee":
            money[name] = ehail_fee
        else:
            money[name] = to_numeric(_field(raw, name)[0], scale)
    cols = {
        "vendor_id": _int(raw, "VendorID"),
        "vendor_name": vendor_name(vendor),
        "ratecode_id": _int(raw, "RatecodeID"),
        "pickup_location_id": _int(raw, "PULocationID"),
        "dropoff_location_id": _int(raw, "DOLocationID"),
        "pickup_datetime": to_wall_timestamp(_field(raw, pickup)[0]),
        "dropoff_datetime": to_wall_timestamp(_field(raw, dropoff)[0]),
        "store_and_fwd_flag": _field(raw, "store_and_fwd_flag")[0].cast(StringType()),
        "passenger_count": _int(raw, "passenger_count"),
        "trip_distance": to_numeric(_field(raw, "trip_distance")[0], scale),
        "trip_type": trip_type,
        **money,
        "payment_type": _int(raw, "payment_type"),
        "payment_type_description": payment_description(payment),
    }
    return raw.where(vendor.isNotNull()).select(*[cols[c].alias(c) for c in STAGED_COLUMNS], *keep)


def stage_green(raw: DataFrame, scale: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Green trips with a vendor, cast, renamed and decoded into the 21 staged columns, then the raw columns in ``keep``."""
    return _stage(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime",
                  trip_type=_int(raw, "trip_type"),
                  ehail_fee=to_numeric(_field(raw, "ehail_fee")[0], scale), scale=scale, keep=keep)


def stage_yellow(raw: DataFrame, scale: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Yellow trips with a vendor, in the staged columns; trip type 1 and e-hail fee 0."""
    return _stage(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                  trip_type=F.lit(1).cast(IntegerType()),
                  ehail_fee=to_numeric(F.lit(0), scale), scale=scale, keep=keep)


#: The service labels the union tags rows with: green trips, then yellow trips.
SERVICES = ("Green", "Yellow")


def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow rows tagged with their service; every row kept."""
    return (green.withColumn("service_type", F.lit(SERVICES[0]))
            .unionByName(yellow.withColumn("service_type", F.lit(SERVICES[1]))))


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Integer location id, borough, zone, and the service zone with 'Boro' rewritten to 'Green'."""
    loc, _ = _field(zones, "LocationID")
    return zones.select(
        loc.cast(IntegerType()).alias("locationid"),
        _field(zones, "Borough")[0].alias("borough"),
        _field(zones, "Zone")[0].alias("zone"),
        replace_text(_field(zones, "service_zone")[0], "Boro", "Green").alias("service_zone"),
    )


def first_row_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Exactly one whole row per key: the least by ``order``, then by every other column.

    Implemented as a grouped minimum over a struct, which Spark aggregates
    partially on the map side: however many rows one hot key has, each map
    task sends at most one of them through the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    # A struct minimum is sort-aggregated; leading with the most distinct key
    # (a timestamp, if any) lets the sort settle nearly every comparison on
    # its 8-byte prefix.
    keys = sorted(keys, key=lambda k: not isinstance(df.schema[k].dataType, (TimestampNTZType, TimestampType)))
    return (df.groupBy(*keys)
            .agg(F.min(packed).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest])
            .select(*df.columns))


def trip_facts(trips: DataFrame) -> DataFrame:
    """One row per trip key, keyed by ``trip_id``; the staged columns without ``vendor_name``.

    Duplicates of a key (identical repeats, resends with another fare and trips
    reported by both services) collapse to one of their rows: the first by
    service, then fare, then the remaining columns. The MD5 key is computed
    after deduplication, on surviving rows only; grouping on the five typed
    fields is equivalent and cheaper to hash.
    """
    return with_trip_id(kept_trips(trips))


def kept_trips(trips: DataFrame) -> DataFrame:
    """The rows of the fact table, before they get their ``trip_id``."""
    return first_row_per_key(trips.drop("vendor_name"), KEY_COLUMNS, ["service_type", "fare_amount"])


def with_trip_id(kept: DataFrame) -> DataFrame:
    """Fact columns in order, with ``trip_id`` computed from the key fields."""
    return kept.select(surrogate_key(kept).alias("trip_id"), *[c for c in FACT_COLUMNS if c != "trip_id"])


def enrich_with_zones(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and drop-off borough, zone and service zone for every fact row.

    The dimension is a lookup of a few hundred rows: once its size is checked
    both lookups are broadcast hash joins and the fact side is never shuffled;
    a larger dimension is left to the planner (sort-merge join).
    """
    dim = zones.select("locationid", "borough", "zone", "service_zone")
    mark = F.broadcast if fits_broadcast(dim) else (lambda d: d)
    pu = mark(dim.select(F.col("locationid").alias("_pu"), F.col("borough").alias("pickup_borough"),
                         F.col("zone").alias("pickup_zone"),
                         F.col("service_zone").alias("pickup_service_zone")))
    do = mark(dim.select(F.col("locationid").alias("_do"), F.col("borough").alias("dropoff_borough"),
                         F.col("zone").alias("dropoff_zone"),
                         F.col("service_zone").alias("dropoff_service_zone")))
    out = (facts.select(*KEY_COLUMNS)
           .join(pu, F.col("pickup_location_id") == F.col("_pu"), "left")
           .join(do, F.col("dropoff_location_id") == F.col("_do"), "left"))
    return out.select(*KEY_COLUMNS, "pickup_borough", "pickup_zone", "pickup_service_zone",
                      "dropoff_borough", "dropoff_zone", "dropoff_service_zone")


# -- reference SQL -------------------------------------------------------------
# Plain-SQL statements of the models above (DuckDB dialect), over the raw
# inputs registered as views under their table names. ``MODEL_CTES`` names
# every model; reference queries elsewhere are SELECTs over these names.

MODEL_CTES = """
raw_yellow AS (
  SELECT CAST(VendorID AS BIGINT) AS VendorID,
         make_timestamp(tpep_pickup_datetime) AS tpep_pickup_datetime,
         make_timestamp(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
         passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, Airport_fee, CAST(NULL AS DOUBLE) AS cbd_congestion_fee,
         source_file
  FROM yellow_trips
  UNION ALL
  SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
         trip_distance, CAST(RateCodeID AS DOUBLE), store_and_fwd_flag, pulocationid, dolocationid,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, source_file
  FROM yellow_trips_v2
),
stg_green AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id,
         CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                       WHEN 4 THEN 'Unknown/Other' END AS vendor_name,
         CAST(round(RatecodeID) AS INTEGER) AS ratecode_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id,
         CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, CAST(round(passenger_count) AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance,
         CAST(round(trip_type) AS INTEGER) AS trip_type,
         CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(extra AS DECIMAL(18,2)) AS extra,
         CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(18,2)) AS ehail_fee,
         CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
         CAST(round(payment_type) AS INTEGER) AS payment_type,
         CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                           WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
                           ELSE 'Empty' END AS payment_type_description
  FROM green_trips WHERE VendorID IS NOT NULL
),
stg_yellow AS (
  SELECT CAST(VendorID AS INTEGER) AS vendor_id,
         CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                       WHEN 4 THEN 'Unknown/Other' END AS vendor_name,
         CAST(round(RatecodeID) AS INTEGER) AS ratecode_id,
         CAST(PULocationID AS INTEGER) AS pickup_location_id,
         CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, CAST(round(passenger_count) AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance, 1 AS trip_type,
         CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(extra AS DECIMAL(18,2)) AS extra,
         CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
         CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount, CAST(0 AS DECIMAL(18,2)) AS ehail_fee,
         CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
         CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
         CAST(payment_type AS INTEGER) AS payment_type,
         CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                           WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
                           ELSE 'Empty' END AS payment_type_description
  FROM raw_yellow WHERE VendorID IS NOT NULL
),
unioned AS (
  SELECT *, 'Green' AS service_type FROM stg_green
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM stg_yellow
),
fact_keys AS (
  SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
  FROM unioned
),
dim AS (
  SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough, Zone AS zone,
         replace(service_zone, 'Boro', 'Green') AS service_zone
  FROM taxi_zones
),
year_rows AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(fare_amount AS DECIMAL(10,2)) AS fare_amount,
         CAST(total_amount AS DECIMAL(10,2)) AS total_amount,
         VendorID, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
         DOLocationID, payment_type, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file
  FROM raw_yellow
  WHERE regexp_matches(source_file, '^yellow_tripdata_2024-(0[1-9]|1[0-2])[.]parquet$')
)
"""

STAGED_GREEN_SQL = "SELECT * FROM stg_green"
STAGED_YELLOW_SQL = "SELECT * FROM stg_yellow"
TRIPS_UNIONED_SQL = "SELECT * FROM unioned"
ZONE_DIMENSION_SQL = "SELECT * FROM dim"
ENRICHED_FACT_KEYS_SQL = """
SELECT k.*, p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM fact_keys k
LEFT JOIN dim p ON k.pickup_location_id = p.locationid
LEFT JOIN dim d ON k.dropoff_location_id = d.locationid
"""
