"""Streaming jobs: files land in batches, the job stops and resumes, and the
final result equals the batch computation over all files."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from hackline.functions.keys import KEY_COLUMNS
from hackline.plans import checks, jobs, streams, yearly
from hackline.streaming import landed
from tests.helpers import bag


def _land(root: str, landing: str, name: str) -> None:
    shutil.copyfile(os.path.join(root, name), os.path.join(landing, name))


def test_incremental_load_survives_restarts(spark, small_root):
    work = tempfile.mkdtemp(prefix="landing-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    os.makedirs(landing)

    def run():
        rows = yearly.year_rows(streams.landed_raw(spark, landing, "yellow"), 2024)
        return landed.append_to_folder(rows, out, ckpt).count()

    _land(small_root, landing, "yellow_trips.parquet")
    first = run()
    assert first == spark.read.parquet(os.path.join(small_root, "yellow_trips.parquet")).count()
    _land(small_root, landing, "yellow_trips_v2.parquet")
    run()
    assert run() == jobs.year_rows(spark, small_root).count()  # nothing new adds nothing
    _land(small_root, landing, "yellow_trips.parquet")  # landed again under the same name
    run()
    stored = spark.read.parquet(out)
    assert bag(stored.collect()) == bag(jobs.year_rows(spark, small_root).select(*stored.columns).collect())


def test_running_totals_resume_without_double_counting(spark, small_root):
    work = tempfile.mkdtemp(prefix="landing-")
    landing, out, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    os.makedirs(landing)

    def run():
        staged = streams.landed_staged(spark, landing)
        return landed.running_totals(landed.trip_counts_by_hour(staged), out, ckpt)

    _land(small_root, landing, "green_trips.parquet")
    _land(small_root, landing, "yellow_trips.parquet")
    run()
    _land(small_root, landing, "yellow_trips_v2.parquet")
    got = run()
    run()
    want = landed.trip_counts_by_hour(jobs.unioned(spark, small_root))
    assert bag(got.collect()) == bag(want.collect())


def test_stream_dedup_emits_each_key_once(spark, odd_root):
    got = streams.stream_dedup_trips(spark, odd_root)
    assert got.count() == got.select(*KEY_COLUMNS).distinct().count()
    facts = jobs.keys(spark, odd_root)
    assert facts.exceptAll(got.select(*KEY_COLUMNS)).count() == 0
    assert got.select(*KEY_COLUMNS).exceptAll(facts).count() == 0


def test_quality_monitor_equals_batch_counts(spark, odd_root):
    got = streams.stream_quality_monitor(spark, odd_root)
    batch = landed.quality_counts(jobs.raw_service_rows(spark, odd_root), checks.ACCEPTED_VENDORS,
                                  checks.ACCEPTED_PAYMENTS)
    assert bag(got.collect()) == bag(batch.select(*got.columns).collect())


def test_jobs_resume_and_take_every_file_of_a_folder(spark, small_root):
    landing = tempfile.mkdtemp(prefix="landing-")
    for name in ("green_trips.parquet", "yellow_trips.parquet", "yellow_trips_v2.parquet"):
        os.makedirs(os.path.join(landing, name))
        shutil.copyfile(os.path.join(small_root, name), os.path.join(landing, name, "tripdata_2024-12.parquet"))
    first = streams.incremental_file_load(spark, landing).count()
    assert first == jobs.year_rows(spark, small_root).count()
    assert streams.incremental_file_load(spark, landing).count() == first
    late = os.path.join(landing, "yellow_trips_v2.parquet", "a_late_delivery.parquet")
    shutil.copyfile(os.path.join(small_root, "yellow_trips_v2.parquet"), late)
    os.utime(late, (1.6e9, 1.6e9))  # written long before the files taken so far
    added = spark.read.parquet(late).count()
    assert streams.incremental_file_load(spark, landing).count() == first + added


def test_windows_lose_only_pickups_dated_after_their_file(spark, small_root):
    got = streams.stream_windowed_counts_with_watermark(spark, small_root)
    closed = got.agg(F.max("window_end")).first()[0]
    dated = [landed.within_file_month(jobs.raw_trips(spark, small_root, s), jobs.TIME_COLUMNS[s][0])
             .where("VendorID is not null").select(F.col(jobs.TIME_COLUMNS[s][0]).alias("t")) for s in ("green", "yellow")]
    want = dated[0].union(dated[1]).where(F.col("t") < F.lit(closed)).count()
    assert got.agg(F.sum("trips")).first()[0] == want > 0.95 * jobs.unioned(spark, small_root).count()


def test_paired_reports_take_one_batch_for_what_has_landed(spark, tmp_path):
    def landed_reports(name):
        return spark.readStream.schema("trip int, source_file string, total_amount double").parquet(str(tmp_path / name))

    def land(name, trips, month):
        (spark.createDataFrame([(t, f"{name}_tripdata_2024-{month:02d}.parquet", 1.0) for t in trips],
                               "trip int, source_file string, total_amount double")
         .coalesce(1).write.mode("append").parquet(str(tmp_path / name)))

    def run():
        pairs = landed.paired_reports(landed_reports("green"), landed_reports("yellow"), ["trip"])
        stored = landed.append_to_folder(pairs, str(tmp_path / "out"), str(tmp_path / "state"), closing_batch=False)
        batches = [f for f in os.listdir(tmp_path / "state" / "offsets") if f.isdigit()]
        return sorted(r["trip"] for r in stored.collect()), len(batches)

    land("green", [1, 2, 3], 1)
    land("yellow", [1, 4], 1)
    assert run() == ([1], 1)
    land("green", [4, 5], 2)
    land("yellow", [2, 5], 2)
    assert run() == ([1, 2, 4, 5], 2)
