"""Jobs whose answers plain counting over the stored rows can restate."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from hackline.plans import jobs
from hackline.reference_sql import REFERENCE_SQL
from tests.conftest import duck
from tests.helpers import bag

TRIPS = ["green_trips", "yellow_trips", "yellow_trips_v2"]


def stored(root, table):
    return pq.read_table(f"{root}/{table}.parquet")


@pytest.fixture(params=["odd_root", "small_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_schema_report_lists_every_stored_column(spark, root):
    want = set()
    for name in TRIPS:
        table = stored(root, name)
        columns = [c for c in table.column_names if c != "source_file"]
        want |= {(file, c) for file in table["source_file"].unique().to_pylist() for c in columns}
    found = jobs.infer_trip_file_schema(spark, root).collect()
    assert len(found) == len(want)
    assert {(r["source_file"], r["column_name"]) for r in found} == want
    types = {(r["column_name"], r["data_type"]) for r in found if r["column_name"].startswith("tpep")}
    assert types == {(f"tpep_{end}_datetime", kind) for end in ("pickup", "dropoff") for kind in ("bigint", "timestamp_ntz")}


def test_null_profile_counts_every_null(spark, root):
    want = []
    for name in TRIPS:
        for file, rows in stored(root, name).to_pandas(types_mapper=None).groupby("source_file"):
            want += [(file, c, len(rows), int(rows[c].isna().sum())) for c in rows.columns if c != "source_file"]
    assert bag(jobs.column_null_profile(spark, root).collect()) == bag(want)


def test_nonpositive_fares_are_those_of_the_facts(spark, root):
    facts = jobs.trip_facts(spark, root).where("fare_amount is not null").collect()
    found = jobs.nonpositive_fares(spark, root)
    want = [tuple(r[c] for c in found.columns) for r in facts if r["fare_amount"] <= 0]
    assert want and bag(found.collect()) == bag(want)


def test_clustered_layout_stores_every_row_of_the_year(spark, root):
    want = duck(root).execute(REFERENCE_SQL["write_shuffled_layout"])
    names = [d[0] for d in want.description]
    assert bag(jobs.write_clustered_layout(spark, root).select(*names).collect()) == bag(want.fetchall())


def test_least_used_zone_and_the_report_of_the_month(spark, root):
    month = stored(root, "yellow_trips_v2").to_pylist()
    names = {int(r["LocationID"]): r["Zone"] for r in stored(root, "taxi_zones").to_pylist()}
    pickups = Counter(r["pulocationid"] for r in month if r["source_file"] == jobs.BATCH_MONTH_FILE)
    count, zone = min((n, zone) for zone, n in pickups.items() if zone in names)
    least = jobs.least_frequent_pickup_zone(spark, root).collect()
    assert [tuple(r) for r in least] == [(names[zone], count)]
    report = jobs.batch_questions_report(spark, root).collect()
    day, longest = jobs.trips_on_day(spark, root).first()[0], jobs.longest_trip_hours(spark, root).first()[0]
    assert [tuple(r) for r in report] == [(day, longest, names[zone], count)]
