"""Where the raw trip deliveries and the zone lookup live.

A data root holds one Parquet input per delivery format: green trips,
yellow trips in the older format (epoch-microsecond times) and in the newer
one (real timestamps, lower-case names), and the zone lookup as read from its
CSV (all strings). Each trip row names its monthly file in ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackline.functions.time import coerce_timestamp
from hackline.sources.files import load_by_name

#: Parquet inputs per service under a data root, oldest format first.
SERVICE_INPUTS = {
    "green": ["green_trips.parquet"],
    "yellow": ["yellow_trips.parquet", "yellow_trips_v2.parquet"],
}
ZONE_INPUT = "taxi_zones.parquet"

#: Declared schemas of the delivery formats, as stored in their files.
GREEN_FORMAT = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID int, DOLocationID int, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type double, trip_type double, congestion_surcharge double, "
    "source_file string")
YELLOW_EPOCH_FORMAT = (
    "VendorID int, tpep_pickup_datetime bigint, tpep_dropoff_datetime bigint, passenger_count double, "
    "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, "
    "DOLocationID int, payment_type bigint, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double, Airport_fee double, source_file string")
YELLOW_TIMESTAMP_FORMAT = (
    "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RateCodeID bigint, store_and_fwd_flag string, "
    "pulocationid int, dolocationid int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, cbd_congestion_fee double, "
    "source_file string")

#: Per service: (name of the input under a data root, declared schema) of each format. An
#: input is one file or a folder of files of any name.
LANDED_FORMATS = {
    "green": [("green_trips.parquet", GREEN_FORMAT)],
    "yellow": [("yellow_trips.parquet", YELLOW_EPOCH_FORMAT),
               ("yellow_trips_v2.parquet", YELLOW_TIMESTAMP_FORMAT)],
}

#: Names of the pickup and drop-off time columns per service.
TIME_COLUMNS = {
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
}


def service_paths(root: str, service: str) -> list[str]:
    return [f"{root.rstrip('/')}/{name}" for name in SERVICE_INPUTS[service]]


def zone_path(root: str) -> str:
    return f"{root.rstrip('/')}/{ZONE_INPUT}"


def coerce_times(service: str):
    """A per-schema-group step turning the service's time columns into timestamps."""
    names = {n.lower() for n in TIME_COLUMNS[service]}

    def prepare(df: DataFrame) -> DataFrame:
        cols = []
        for name in df.columns:
            if name.lower() in names:
                cols.append(coerce_timestamp(df, name).alias(name))
            else:
                cols.append(df[f"`{name}`"])
        return df.select(*cols)

    # Equal for every call with the same service, so loads can be reused.
    prepare.cache_key = ("coerce_times", service)
    return prepare


def raw_trips(spark: SparkSession, root: str, service: str) -> DataFrame:
    """Every raw row of one service, all formats aligned by name, times as timestamps."""
    return load_by_name(spark, service_paths(root, service), prepare=coerce_times(service))


def raw_zones(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(zone_path(root))
