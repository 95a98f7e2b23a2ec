"""Monthly file reads: a year's months with gaps and two stored formats, a
whole service folder, and landed files loaded once each."""

from __future__ import annotations

import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from hackline.plans import jobs
from hackline.plans.inputs import YELLOW_TIMESTAMP_FORMAT, coerce_times
from hackline.sources.files import scan_months, scan_service
from hackline.streaming.landed import load_new_files
from tests.helpers import bag

FORMAT_OF_MONTH = {m: "yellow_trips" if m <= 9 else "yellow_trips_v2" for m in range(1, 13)}


def _land_month(root: str, folder: str, month: int) -> str:
    """Write one month of the yellow tables as its own file, named as delivered, without ``source_file``."""
    name = f"yellow_tripdata_2024-{month:02d}.parquet"
    table = os.path.join(root, FORMAT_OF_MONTH[month] + ".parquet")
    duckdb.sql(f"COPY (SELECT * EXCLUDE (source_file) FROM read_parquet('{table}') "
               f"WHERE source_file = '{name}') TO '{os.path.join(folder, name)}' (FORMAT parquet)")
    return name


@pytest.fixture(scope="module")
def monthly_folder(small_root):
    folder = tempfile.mkdtemp(prefix="months-")
    present = [m for m in range(1, 13) if m not in (5, 11)]  # two months never delivered
    names = [_land_month(small_root, folder, m) for m in present]
    return folder, names


def _expected(spark, root, names):
    return jobs.raw_trips(spark, root, "yellow").where(F.col("source_file").isin(names))


def test_scan_months_skips_absent_months_and_aligns_formats(spark, small_root, monthly_folder):
    folder, names = monthly_folder
    got = scan_months(spark, folder, "yellow", 2024, prepare=coerce_times("yellow"))
    want = _expected(spark, small_root, names)
    assert {r[0] for r in got.select("source_file").distinct().collect()} == set(names)
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())


def test_scan_months_reads_only_the_asked_months(spark, small_root, monthly_folder):
    folder, _ = monthly_folder
    got = scan_months(spark, folder, "yellow", 2024, months=[2, 3, 5], prepare=coerce_times("yellow"))
    names = ["yellow_tripdata_2024-02.parquet", "yellow_tripdata_2024-03.parquet"]
    want = _expected(spark, small_root, names).select(*got.columns)  # older format only: fewer columns
    assert bag(got.collect()) == bag(want.collect())


def test_scan_months_rejects_years_outside_range(spark, monthly_folder):
    with pytest.raises(ValueError):
        scan_months(spark, monthly_folder[0], "yellow", 1999)


def test_scan_service_reads_every_file(spark, small_root, monthly_folder):
    folder, names = monthly_folder
    got = scan_service(spark, folder, prepare=coerce_times("yellow"))
    want = _expected(spark, small_root, names)
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())


def test_load_new_files_takes_each_file_once(spark, small_root):
    work = tempfile.mkdtemp(prefix="landed-")
    src, dst, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    os.makedirs(src)
    schema = YELLOW_TIMESTAMP_FORMAT.rsplit(", source_file string", 1)[0]
    v2 = spark.read.parquet(os.path.join(small_root, "yellow_trips_v2.parquet"))

    def rows_of(names):
        return v2.where(F.col("source_file").isin(names))

    first = [_land_month(small_root, src, m) for m in (10, 11)]
    stored = load_new_files(spark, src, dst, schema, ckpt)
    assert stored.count() == rows_of(first).count()
    assert load_new_files(spark, src, dst, schema, ckpt).count() == rows_of(first).count()
    late = _land_month(small_root, src, 12)
    stored = load_new_files(spark, src, dst, schema, ckpt)
    want = rows_of(first + [late])
    assert bag(stored.select(*want.columns).collect()) == bag(want.collect())
