"""Time joins against comparing every row with every other, on built rows with ties, nulls and gaps."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hackline.operators import temporal

START = dt.datetime(2024, 2, 28, 22)


def _moment(chance, hours):
    return None if chance.random() < 0.05 else START + dt.timedelta(minutes=10 * chance.randrange(6 * hours))


@pytest.mark.parametrize("hours", [2, 200])
def test_latest_before_equals_looking_at_every_event(spark, hours):
    chance = random.Random(hours)
    zones = [1, 1, 1, 2, 3, None]  # zone 1 is hot
    rows = [(k, chance.choice(zones), _moment(chance, hours)) for k in range(120)] + [(999, 9, START)]
    events = [(chance.choice(zones[:5]), _moment(chance, hours)) for _ in range(80)]
    events += events[:20] + [(None, START)]
    found = temporal.latest_before(spark.createDataFrame(rows, "id int, zone int, at timestamp_ntz"),
                                   spark.createDataFrame(events, "zone int, free timestamp_ntz"), ["zone"], "at", "free")
    assert found.columns == ["id", "zone", "at", "free"]
    want = {(k, zone, at, max((e for z, e in events if z == zone and zone and e and at and e <= at), default=None))
            for k, zone, at in rows}
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("hours", [2, 60])
def test_count_overlaps_equals_comparing_all_pairs(spark, hours):
    chance = random.Random(hours)
    rows = [(chance.choice("aaabc"), _moment(chance, hours), _moment(chance, hours)) for _ in range(150)]
    rows += [("long", START, START + dt.timedelta(days=9)), ("long", START + dt.timedelta(days=8), START + dt.timedelta(days=8, hours=1)),
             ("touching", START, START + dt.timedelta(hours=1)), ("touching", START + dt.timedelta(hours=1), START + dt.timedelta(hours=2)),
             ("same", START, START + dt.timedelta(hours=1)), ("same", START, START + dt.timedelta(hours=1)), (None, START, START + dt.timedelta(1))]
    found = temporal.count_overlaps(spark.createDataFrame(rows, "route string, a timestamp_ntz, b timestamp_ntz"), ["route"], "a", "b")
    want = set()
    for route in {r[0] for r in rows} - {None}:
        trips = [(a, b) for r, a, b in rows if r == route and a and b and b > a]
        others = [sum(a < d and c < b for m, (c, d) in enumerate(trips) if m != k) for k, (a, b) in enumerate(trips)]
        want.add((route, len(trips), sum(n > 0 for n in others), sum(others) // 2))
    assert {tuple(r) for r in found.collect()} == want
