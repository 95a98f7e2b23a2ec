"""Alerts for silent groups, with the feed arriving in parts and the stream stopped between them."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from hackline.streaming import landed, quiet

START = dt.datetime(2024, 3, 1)


def test_each_silence_is_reported_once_and_in_time(spark):
    chance = random.Random(5)
    minutes = {zone: sorted(chance.sample(range(1500), 14)) for zone in range(4)}
    minutes |= {7: [0, 60, 121], 8: [1000], 9: [1440, 1500], 10: [1439]}  # exactly at the limit, and about the feed's end
    events = sorted((START + dt.timedelta(minutes=m), zone) for zone, times in minutes.items() for m in times)
    events += [(START + dt.timedelta(minutes=1500), 9)] * 3
    folder = tempfile.mkdtemp(prefix="feed-")
    found = []
    edges = [START + dt.timedelta(minutes=m) for m in (0, 122, 500, 505, 1501)]
    for low, high in zip(edges, edges[1:]):
        part = [e for e in events if low <= e[0] < high] + [(None, 1), (low, None)]
        spark.createDataFrame(part, "at timestamp_ntz, zone int").write.mode("append").parquet(f"{folder}/in")
        feed = spark.readStream.schema("at timestamp_ntz, zone int").parquet(f"{folder}/in")
        stored = landed.append_to_folder(quiet.silences(feed, "zone", "at"), f"{folder}/out", f"{folder}/state", large_state=True)
        found.append({tuple(r) for r in stored.collect()})
        assert stored.count() == len(found[-1])
        clock = max(e[0] for e in part[:-1] if e[0])
        want = set()
        for zone, times in minutes.items():
            seen = [START + dt.timedelta(minutes=m) for m in times if START + dt.timedelta(minutes=m) < high]
            for a, b in zip(seen, [*seen[1:], None]):
                alert = a + dt.timedelta(hours=1)
                if clock > alert and (b is None or b > alert):
                    want.add((zone, a, alert))
        assert found[-1] == want
