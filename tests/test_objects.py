"""Rows landed as objects, and the typed columns read back from them."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackline.operators.quality import diff_rows
from hackline.plans import jobs, operations, reports, staging
from hackline.sources import objects
from hackline.sources.objects import field_names, read_fields, row_to_object
from tests.helpers import bag


@pytest.mark.parametrize("service", ["green", "yellow"])
def test_objects_rebuild_the_ingested_table(spark, odd_root, service):
    returned = jobs.land_raw_trip_objects(spark, odd_root)
    landed = spark.table("raw.landed_trips")
    assert landed.columns == ["service_type", "source_file", "trip"]
    assert returned.count() == landed.count() == jobs.raw_service_rows(spark, odd_root).count()
    ingested = getattr(jobs, f"ingest_{service}_trips")(spark, odd_root)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ingested.schema if f.name != "SOURCE_FILE")
    rebuilt = read_fields(landed.where(F.lower("service_type") == service), "trip", fields, ("source_file",))
    assert diff_rows(rebuilt.withColumnRenamed("source_file", "SOURCE_FILE"), ingested).count() == 0


def test_typed_columns_equal_the_raw_rows(spark, odd_root):
    found = jobs.land_raw_trip_objects(spark, odd_root)
    raw = jobs.raw_service_rows(spark, odd_root).select(
        F.initcap("service").alias("service_type"), "source_file", "vendor_id", "pickup_datetime", "dropoff_datetime",
        "pickup_location_id", "dropoff_location_id")
    assert diff_rows(found, raw).count() == 0
    newer = spark.read.parquet(f"{odd_root}/yellow_trips_v2.parquet")
    names = sorted(c for c in newer.columns if c != "source_file")
    with_fee = found.where("cbd_congestion_fee IS NOT NULL")
    assert with_fee.count() == newer.where("cbd_congestion_fee IS NOT NULL").count()
    assert [r[0] for r in with_fee.select("field_names").distinct().collect()] == [names]


def test_green_payment_types_decode_when_staged(spark):
    # Two made-up green trips, as a delivery stores them.
    raw = spark.createDataFrame([(1, 1.0), (2, 2.0)], "VendorID int, payment_type double")
    for name, kind in [("lpep_pickup_datetime", "timestamp_ntz"), ("lpep_dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
                       *((c, "double") for c in ["RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "trip_type",
                                                 *staging.MONEY_COLUMNS])]:
        raw = raw.withColumn(name, F.lit(None).cast(kind))
    expected = spark.createDataFrame([(1, 1, "Credit card"), (2, 2, "Cash")], "vendor_id int, payment_type int, payment_type_description string")
    assert diff_rows(staging.stage_green(raw), expected).count() == 0
    wrong = expected.replace("Cash", "Coins")
    assert {(r["payment_type_description"], r["diff"]) for r in diff_rows(staging.stage_green(raw), wrong).collect()} == {
        ("Coins", "missing"), ("Cash", "unexpected")}


def test_only_failed_errors_fail_a_build(spark):
    columns = "test string, severity string, status string, failures bigint"
    fine = [("a", "error", "pass", 0), ("b", "warn", "warn", 3)]
    operations.assert_build_passed(spark.createDataFrame(fine, columns))
    with pytest.raises(Exception, match="c"):
        operations.assert_build_passed(spark.createDataFrame([*fine, ("c", "error", "error", 1)], columns))


def test_disputed_amounts_list_every_report(spark):
    # Made-up reports: the first trip in two files with other amounts, the second repeated unchanged, the third without a total once.
    trips = spark.createDataFrame(
        [(1, "g", 5, 9), (1, "y", 7, 11), (1, "y", 7, 11), (2, "g", 5, 9), (2, "y", 5, 9), (3, "g", 5, None), (3, "g", 5, 9), (4, "g", None, None)],
        "vendor_id int, source_file string, fare int, total int")
    trips = trips.selectExpr("*", "CAST(fare AS decimal(18,2)) AS fare_amount", "CAST(total AS decimal(18,2)) AS total_amount", "timestamp_ntz'2024-01-01' AS pickup_datetime", "timestamp_ntz'2024-01-02' AS dropoff_datetime",
                             "1 AS pickup_location_id", "2 AS dropoff_location_id")
    found = {r["vendor_id"]: ([tuple(x) for x in r["reports"]], r["at_stake"]) for r in reports.disputed_trip_amounts(trips).collect()}
    d = Decimal
    assert found == {1: ([("g", d(5), d(9), 1), ("y", d(7), d(11), 2)], d(2)), 3: ([("g", d(5), None, 1), ("g", d(5), d(9), 1)], d(0))}


def test_fields_are_found_in_any_spelling(spark):
    # Made-up objects: one field in two spellings, beside a list, an object and a name with a quote.
    parts = [spark.sql(f"SELECT {fields}") for fields in ("1 AS Fare, array(1, 2) AS stops, named_struct('a', 1) AS `driver's`", "2L AS fare, 'x' AS Zone",
                                                          "CAST(NULL AS int) AS FARE", "'y' AS zone")]
    landed = reduce(DataFrame.unionByName, (p.select(row_to_object(p).alias("o")) for p in parts))
    found = read_fields(landed.withColumn("names", field_names("o")), "o", "fare bigint, ZONE string, `Driver's` string", ("names",))
    assert found.columns == ["names", "fare", "ZONE", "Driver's"]
    assert sorted(map(tuple, found.collect())) == [(["FARE"], None, None, None), (["Fare", "driver's", "stops"], 1, None, '{"a":1}'),
                                                   (["Zone", "fare"], 2, "x", None), (["zone"], None, "y", None)]


def test_landed_fields_are_read_without_copying_whole_objects(spark):
    landed = spark.range(3).select(F.to_variant_object(F.struct("id")).alias("o"))
    assert "map<string,variant>" not in read_fields(landed, "o", "ID bigint")._jdf.queryExecution().toString()


@pytest.mark.parametrize("known", [None, [["b"], ["a", "A"]]])
def test_names_that_differ_in_case_only_fail(spark, known):
    landed = spark.sql("SELECT parse_json('{\"a\": 1, \"A\": 2}') AS o")
    with pytest.raises(Exception, match="case only"):
        read_fields(landed, "o", "a int", known=known).collect()


def test_landed_trips_are_not_searched_for_their_field_names(spark, small_root, monkeypatch):
    def search(obj):
        raise AssertionError("the files tell the names")

    monkeypatch.setattr(objects, "field_names", search)
    assert jobs.land_raw_trip_objects(spark, small_root).where("vendor_id IS NOT NULL").count() > 0


def test_fields_of_known_names_keep_nulls_and_types(spark):
    # Made-up objects: a null field, a missing one, a null object and times in both forms.
    landed = spark.sql("""SELECT to_variant_object(named_struct('Fare', CAST(NULL AS int), 'at', 1000000L)) AS o
                          UNION ALL SELECT to_variant_object(named_struct('fare', 2.5D, 'AT', timestamp_ntz'1970-01-01 00:00:01'))
                          UNION ALL SELECT to_variant_object(named_struct('zone', 'x')) UNION ALL SELECT NULL""")
    found = [read_fields(landed, "o", "fare double, at timestamp_ntz, zone string", known=known)
             for known in (None, [["Fare", "at"], ["fare", "AT"], ["zone"], ["ZONE"]])]
    second = datetime(1970, 1, 1, 0, 0, 1)
    for rows in found:
        assert bag(rows.collect()) == bag([(None, second, None), (2.5, second, None), (None, None, "x"), (None, None, None)])
