"""Laws of the fact table and of the monthly merge, checked against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hackline.functions.keys import KEY_COLUMNS
from hackline.operators.quality import DataQualityError
from hackline.plans import jobs, operations, staging
from hackline.sources import tables
from tests.helpers import bag


def test_facts_keep_one_whole_input_row_per_key(spark, odd_root):
    unioned = jobs.unioned(spark, odd_root).cache()
    facts = staging.trip_facts(unioned).cache()
    assert facts.count() == unioned.select(*KEY_COLUMNS).distinct().count()
    assert facts.select("trip_id").distinct().count() == facts.count()
    # Every fact row is one of its key's input rows, whole.
    inputs = unioned.drop("vendor_name")
    assert facts.drop("trip_id").exceptAll(inputs).limit(1).count() == 0


def test_key_set_does_not_depend_on_partitioning(spark, odd_root):
    unioned = jobs.unioned(spark, odd_root)
    a = staging.trip_facts(unioned).select("trip_id")
    b = staging.trip_facts(unioned.repartition(3, F.rand(1))).select("trip_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trip_id_is_md5_of_rendered_fields(spark):
    # Made-up staged rows for the test; the second has a null vendor.
    rows = spark.createDataFrame(
        [(1, "2024-01-01 10:00:00", "2024-01-01 10:10:00", 5, 7),
         (None, "2024-01-01 10:00:00.5", "2024-01-01 10:10:00", 5, 7)],
        "vendor_id int, p string, d string, pickup_location_id int, dropoff_location_id int")
    rows = rows.select("vendor_id", F.col("p").cast("timestamp_ntz").alias("pickup_datetime"),
                       F.col("d").cast("timestamp_ntz").alias("dropoff_datetime"),
                       "pickup_location_id", "dropoff_location_id")
    from hackline.functions.keys import surrogate_key
    got = [r[0] for r in rows.select(surrogate_key(rows)).collect()]
    import hashlib
    want = [hashlib.md5(b"1-2024-01-01 10:00:00.000000-2024-01-01 10:10:00.000000-5-7").hexdigest(),
            hashlib.md5(b"_null_-2024-01-01 10:00:00.500000-2024-01-01 10:10:00.000000-5-7").hexdigest()]
    assert got == want


def test_merge_gives_the_full_key_set_and_is_idempotent(spark, odd_root):
    month = jobs.month_file_filter("2024-12")
    before = staging.trip_facts(jobs.unioned_where(spark, odd_root, ~month)).cache()
    incoming = jobs.unioned_where(spark, odd_root, month).cache()
    merged = operations.merge_into_facts(before, incoming).cache()
    full = staging.trip_facts(jobs.unioned(spark, odd_root)).select("trip_id")
    ids = merged.select("trip_id")
    assert ids.exceptAll(full).count() == 0 and full.exceptAll(ids).count() == 0
    again = operations.merge_into_facts(merged, incoming).select("trip_id")
    assert again.exceptAll(ids).count() == 0 and ids.exceptAll(again).count() == 0
    # Keys the month does not touch keep their stored row.
    touched = incoming.select(*KEY_COLUMNS).distinct()
    untouched = before.join(touched, [before[c].eqNullSafe(touched[c]) for c in KEY_COLUMNS], "left_anti")
    assert untouched.exceptAll(merged).count() == 0


def test_merging_a_month_leaves_the_files_of_other_months(spark, odd_root):
    merged = jobs.merge_month_into_facts(spark, odd_root)
    assert bag(merged.select("trip_id").collect()) == bag(jobs.facts(spark, odd_root).select("trip_id").collect())
    table = spark.table("core.fct_trips")
    files = {(r["pickup_month"], r["folder"]) for r in table.select(
        "pickup_month", F.regexp_extract("_metadata.file_path", "([0-9a-f]{32})/", 1).alias("folder")).distinct().collect()}
    arriving = operations.with_pickup_month(jobs.unioned_where(spark, odd_root, jobs.month_file_filter(jobs.MERGE_MONTH)))
    touched = {r[0] for r in arriving.select("pickup_month").distinct().collect()}
    assert len(files) == len({month for month, _ in files}) > len(touched)
    assert len({folder for month, folder in files if month in touched}) == 1
    assert len({folder for _, folder in files}) == 2
    with pytest.raises(ValueError):  # its rows no longer lie in one directory
        tables.table_location(spark, "core.fct_trips")


def test_closing_a_month_again_adds_nothing_and_a_failed_close_changes_nothing(spark, odd_root):
    first = {r["month"]: r for r in jobs.close_month(spark, odd_root).collect()}
    here, zones = jobs.month_file_filter(jobs.MERGE_MONTH), jobs.zones_dim(spark, odd_root)
    delivered, staged = jobs.raw_service_rows(spark, odd_root).where(here), jobs.reported_trips(spark, odd_root).where(here)
    held = spark.table("core.held_back_trips")
    assert held.count() == sum(r["held_back"] for r in first.values()) and "source_file" in held.columns
    again = operations.close_month(jobs.CLOSED_TABLE, "core.held_back_trips", delivered, staged, zones).collect()
    assert all(r["new_trips"] == 0 and r["facts_after"] == first[r["month"]]["facts_after"] for r in again)
    before = bag(spark.table(jobs.CLOSED_TABLE).collect())
    with pytest.raises(DataQualityError):  # a service that the facts do not know
        operations.close_month(jobs.CLOSED_TABLE, "core.held_back_trips", delivered,
                               staged.withColumns({"service_type": F.lit("Blue"), "vendor_id": F.lit(9)}), zones)
    assert bag(spark.table(jobs.CLOSED_TABLE).collect()) == before


def test_zone_history_keeps_versions(spark):
    # Made-up lookups: zone 1 stays, 2 changes, 3 goes and comes back, 4 has no borough.
    def apply(day, *rows):
        zones = spark.createDataFrame([(*r, "S") for r in rows], "locationid int, borough string, zone string, service_zone string")
        return {(r["locationid"], r["zone"], str(r["valid_from"]), str(r["valid_to"]))
                for r in operations.apply_zone_delivery(spark, "zone_versions", zones, day).collect()}

    apply("2024-01-01", (1, "A", "x"), (2, "A", "y"), (3, "A", "z"), (4, None, "w"))
    apply("2024-02-01", (1, "A", "x"), (2, "A", "y "), (4, None, "w"))
    want = {(1, "x", "2024-01-01", "None"), (4, "w", "2024-01-01", "None"), (2, "y", "2024-01-01", "2024-02-01"),
            (2, "y ", "2024-02-01", "None"), (3, "z", "2024-01-01", "2024-02-01"), (3, "z", "2024-03-01", "None")}
    for _ in range(2):
        assert apply("2024-03-01", (1, "A", "x"), (2, "A", "y "), (3, "A", "z"), (4, None, "w")) == want
