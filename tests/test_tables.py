"""Table lifecycle, audited publishing, layouts and the one-month rewrite."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hackline.plans import jobs, operations, staging, yearly
from hackline.sources import layouts
from hackline.sources.tables import (
    clone_table, drop_table, publish_audited, remove_partitions, replace_table, restore_table, show_partitions,
    table_location, table_version, write_data_dir, write_partitions,
)
from tests.helpers import bag


def test_restore_and_clone(spark, small_root):
    restored = jobs.restore_dropped_table(spark, small_root).first()
    year = jobs.year_rows(spark, small_root).count()
    assert (restored["rows_before"], restored["read_failed_after_drop"], restored["rows_after"]) == (year, True, year)
    cloned = jobs.clone_table(spark, small_root).first()
    assert tuple(cloned) == (year, year, year)
    assert spark.table(jobs.YEAR_TABLE + "_clone").count() == 0


def test_rejected_load_leaves_the_published_table(spark, small_root):
    rows = jobs.year_rows(spark, small_root)
    first = publish_audited(rows, "audited_year", lambda p: True, yearly.REPAIRED, yearly.load_profile)
    kept = table_location(spark, "audited_year")
    second = publish_audited(rows.limit(5), "audited_year", lambda p: False, yearly.REPAIRED,
                             yearly.load_profile)
    assert first.published and not second.published
    assert table_location(spark, "audited_year") == kept
    assert second.profile["total_rows"] == 5 and len(second.preview) == 3


def plans_of(spark, run) -> list[str]:
    """The physical plans of all queries that ``run`` starts."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark._jsc.sc().listenerBus()
    bus.waitUntilEmpty()
    # The store forgets old queries, so new ones are told by their number and not by their place.
    found = store.executionsList()
    last = max((found.apply(k).executionId() for k in range(found.size())), default=-1)
    run()
    bus.waitUntilEmpty()
    found = store.executionsList()
    return [e.physicalPlanDescription() for e in map(found.apply, range(found.size())) if e.executionId() > last]


def sorts_of_write(spark, write) -> int:
    """How many sorts the plan of the write that ``write`` runs has."""
    plan = next(p for p in plans_of(spark, write) if "WriteFiles" in p)
    # An adapted plan is listed as it was first and as it ran.
    sorts, writes = (len(re.findall(rf"^\(\d+\) {node}", plan, re.M)) for node in ("Sort", "WriteFiles"))
    return sorts // writes


def test_partitioned_writes_do_not_sort_again(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "id % 3 AS part", "timestamp_ntz '2024-03-01' + make_interval(0, 0, 0, 0, id) AS at")
    assert sorts_of_write(spark, lambda: write_data_dir(rows, str(tmp_path / "parts"), ["part"])) == 0
    assert spark.read.parquet(str(tmp_path / "parts")).groupBy("part").count().count() == 3
    assert sorts_of_write(spark, lambda: layouts.write_clustered(rows, "by_day", "at", "day", files=4)) == 1
    for file in glob.glob(table_location(spark, "by_day").removeprefix("file:") + "/*/*.parquet"):
        ids = [r["id"] for r in spark.read.parquet(file).collect()]
        assert ids == sorted(ids)


def test_a_corrected_month_is_compared_after_its_rows_are_dealt_out(spark):
    # Made-up trips: of two equal ones the correction keeps one, and it changes another.
    trips = spark.sql("""SELECT TIMESTAMP_NTZ '2024-11-01 10:00:00' AS tpep_pickup_datetime, TIMESTAMP_NTZ '2024-11-01 10:20:00' AS tpep_dropoff_datetime,
        CAST(fare AS decimal(10, 2)) AS fare_amount, CAST(fare AS decimal(10, 2)) AS total_amount, tip, file AS source_file
        FROM VALUES (5, NULL, 'a'), (5, NULL, 'b'), (5, NULL, 'b'), (6, 1D, 'b'), (7, 2D, 'b') AS t(fare, tip, file)""")
    replace_table(trips, "corrected_year", ["source_file"])
    delivered = trips.where("source_file = 'b'").distinct().withColumn("tip", F.when(F.col("tip") == 2, 3.0).otherwise(F.col("tip")))
    reports = []
    plans = plans_of(spark, lambda: reports.extend(yearly.replace_month_file(spark, "corrected_year", delivered, "b").collect()))
    assert sorted(map(tuple, reports)) == [("a", 1, 1, 0, 0), ("b", 4, 3, 2, 1)]
    assert any(re.search(r"hashpartitioning\(_deal#\w+, \d+\), REPARTITION_BY_NUM", p) for p in plans)


def test_a_layout_has_a_file_for_a_million_rows(spark):
    assert layouts._file_count(spark.range(40_000_000), None) == 40


def test_facts_are_stored_by_month(spark, small_root):
    trips = jobs.unioned(spark, small_root)
    stored = operations.store_facts_by_month(trips, "facts_by_month")
    assert bag(stored.drop("pickup_month").collect()) == bag(staging.trip_facts(trips).collect())
    assert stored.where("pickup_month != year(pickup_datetime) * 100 + month(pickup_datetime)").count() == 0


def test_clustered_layout_reads_fewer_rows(spark, small_root):
    answer = jobs.compare_layouts(spark, small_root)
    by_layout = {}
    for r in answer.collect():
        by_layout.setdefault(r["layout"], set()).add(r["VendorID"])
    expected = {r[0] for r in jobs.vendors_in_dropoff_range(spark, small_root).collect()}
    assert by_layout["shuffled"] == by_layout["clustered"] == expected
    reads = {r["layout"]: r["rows_read"] for r in spark.table("layout_scan_rows").collect()}
    assert reads["clustered"] < reads["shuffled"]


def test_zone_and_time_layout_skips_rows_on_either_column(spark, small_root):
    stored = jobs.write_zone_time_layout(spark, small_root).count()
    read = {(r["layout"], r["question"]): r for r in spark.table("zone_time_scan_rows").collect()}
    both = read["zone and time", "both"]
    assert both["rows_found"] == read["time", "both"]["rows_found"] > 0
    assert both["rows_read"] < 0.7 * read["time", "both"]["rows_read"]
    assert all(read["zone and time", q]["rows_read"] < 0.5 * stored for q in ("zone", "period"))


def test_zone_and_time_layout_measures_its_rows_once(spark, small_root):
    plans = plans_of(spark, lambda: jobs.write_zone_time_layout(spark, small_root))
    # One query measures the delivered trips, and each of the two tables is written by one.
    assert sum("Scan parquet" in p and "yellow_trips" in p for p in plans) == 3


def test_interleaving_keeps_nulls_repeats_and_empty_tables(spark):
    # Made-up rows: nulls in either column, a repeated row and none at all.
    rows = spark.sql("SELECT * FROM VALUES (1, timestamp_ntz'2024-03-01'), (1, timestamp_ntz'2024-03-01'), (NULL, timestamp_ntz'1969-12-31'), (2, NULL), (NULL, NULL) AS t(zone, at)")
    for some in (rows, rows.where("zone = 7")):
        for measured in (None, layouts.measure(some, ["zone", "at"])):
            assert bag(layouts.write_interleaved(some, "interleaved", ["zone", "at"], measured=measured).collect()) == bag(some.collect())


def test_interleaving_searches_its_cuts_instead_of_writing_each_comparison_out(spark):
    cuts = {"a": [3, 5, 5, 9], "b": None}
    values = [None, -1.0, 3.0, 4.5, 5.0, 9.0, 100.0, float("inf"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    placed = layouts._with_places(df, {"a": F.col("v"), "b": F.col("v")}, cuts)
    assert placed.columns == ["v", "a", "b"]
    assert [r["a"] for r in placed.collect()] == [3, 0, 1, 1, 2, 3, 3, 3, 3]
    assert {r["b"] for r in placed.collect()} == {0}
    # The plan must not grow with the cuts: a long expression is run uncompiled.
    many = layouts._with_places(df, {"a": F.col("v")}, {"a": list(range(63))})
    one = layouts._with_places(df, {"a": F.col("v")}, {"a": [5]})
    lengths = [len(d._jdf.queryExecution().optimizedPlan().toString()) for d in (many, one)]
    assert abs(lengths[0] - lengths[1]) < 100

def test_month_rewrite_holds_four_files(spark, small_root):
    out = jobs.repartition_month(spark, small_root)
    files = [f for f in out.inputFiles()]
    assert len(files) == 4
    assert out.count() == jobs.batch_month(spark, small_root).count()


def test_quarantine_and_clean_hold_every_row(spark, odd_root):
    quarantined = jobs.quarantine_invalid_trips(spark, odd_root)
    clean = spark.table("trips_clean")
    assert quarantined.count() + clean.count() == jobs.raw_service_rows(spark, odd_root).count()
    assert clean.where(F.size("reasons") > 0).count() == 0
    raw = jobs.whole_service_rows(spark, odd_root)
    stored = clean.unionByName(spark.table("trips_quarantine")).select(*raw.columns)
    assert stored.exceptAll(raw).count() == raw.exceptAll(stored).count() == 0


def test_clone_refuses_rows_and_source_keeps_its_own(spark):
    replace_table(spark.range(5), "clone_source")
    assert clone_table(spark, "clone_source", "clone_copy") == 5
    with pytest.raises(AnalysisException):
        spark.range(3).write.insertInto("clone_copy")
    replace_table(spark.range(2), "clone_copy")
    assert spark.table("clone_source").count() == 5 and spark.table("clone_copy").count() == 2


def test_a_managed_table_is_never_dropped(spark):
    spark.range(3).write.saveAsTable("default.managed_by_others")
    for change in (lambda: drop_table(spark, "managed_by_others"),
                   lambda: replace_table(spark.range(1), "managed_by_others")):
        with pytest.raises(ValueError):
            change()
    assert spark.table("default.managed_by_others").count() == 3


def test_a_table_with_replaced_partitions_is_dropped_restored_and_cloned(spark):
    rows = spark.range(12).select("id", F.when(F.col("id") < 10, F.col("id") % 5).cast("int").alias("part"))
    replace_table(rows, "parted", ["part"])
    before = table_version(spark, "parted")
    new = spark.createDataFrame([(100, 1), (101, 1), (102, 7)], "id bigint, part int")
    show_partitions(spark, "parted", write_partitions(new, "parted", "part"))
    new = spark.createDataFrame([(200, 2)], "id bigint, part int")
    show_partitions(spark, "parted", write_partitions(new, "parted", "part"))
    want = [(0, 0), (5, 0), (100, 1), (101, 1), (102, 7), (200, 2), (3, 3), (8, 3), (4, 4), (9, 4), (10, None), (11, None)]
    assert bag(spark.table("parted").collect()) == bag(want)

    version = drop_table(spark, "parted")
    with pytest.raises(AnalysisException):
        spark.table("parted").count()
    assert restore_table(spark, "parted", version) == 12
    assert clone_table(spark, "parted", "parted_copy") == 12
    assert clone_table(spark, "parted_copy", "parted_copy_2") == 12
    copies = [f for name in ("parted_copy", "parted_copy_2") for f in spark.table(name).inputFiles()]
    assert copies and all("/parted/" in f for f in copies)  # no files of their own

    assert bag(remove_partitions(spark, "parted_copy", "part", [None, 1]).collect()) == bag(
        [r for r in want if r[1] not in (None, 1)])
    with pytest.raises(AnalysisException):
        new.write.insertInto("parted_copy")
    assert bag(spark.table("parted").collect()) == bag(spark.table("parted_copy_2").collect()) == bag(want)
    assert remove_partitions(spark, "parted", "part", [0, 1, 2, 3, 4, 7, None]).count() == 0
    assert restore_table(spark, "parted", before) == 12
    assert bag(spark.table("parted").collect()) == bag(rows.collect())


def test_model_build_reports_eleven_tests(spark, small_root):
    report = {r["test"]: r for r in jobs.trip_model_build(spark, small_root).collect()}
    assert len(report) == 11
    assert report["fct_trips_trip_id_unique"]["status"] == "pass"
    assert report["fct_trips_pickup_location_id"]["severity"] == "error"
    assert all(r["status"] in ("pass", r["severity"]) for r in report.values())
