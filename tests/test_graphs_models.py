"""Graph and model jobs against direct computations with numpy on collected small results."""

from __future__ import annotations

import heapq

import numpy as np
from hackline.operators.graphs import connected_components, pagerank
from hackline.plans import fleet, jobs


def _power_iteration(edges: dict, damping: float = 0.85) -> dict:
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - damping) / n + damping * (flow + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-15:
            break
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_on_built_graph(spark):
    # Made-up weighted edges for the test; node 4 has no outgoing edge.
    edges = {(1, 2): 3, (2, 3): 1, (3, 1): 2, (2, 1): 1, (3, 4): 5, (1, 1): 1}
    df = spark.createDataFrame([(u, v, w) for (u, v), w in edges.items()], "src int, dst int, weight bigint")
    got = {r[0]: r[1] for r in pagerank(df).collect()}
    want = _power_iteration(edges)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-4 * want[k] for k in want)


def test_components_match_union_find(spark):
    # Made-up edges for the test: three components, one a single self loop.
    pairs = [(1, 2), (2, 3), (10, 11), (12, 11), (20, 20), (3, 1)]
    df = spark.createDataFrame(pairs, "src int, dst int")
    got = {r[0]: (r[1], r[2]) for r in connected_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 1)}


def test_fastest_routes_equal_dijkstra(spark, odd_root, small_root):
    for root in (odd_root, small_root):
        legs = {}
        for r in fleet.zone_legs(jobs.keys(spark, root), jobs.zones_dim(spark, root)).collect():
            legs.setdefault(r["src"], {})[r["dst"]] = r["cost"]
        want = {}
        for start in legs:
            done, queue = {}, [(0, 0, start)]
            while queue:
                seconds, count, zone = heapq.heappop(queue)
                if zone not in done:
                    done[zone] = seconds, count
                    for onward, cost in legs.get(zone, {}).items():
                        heapq.heappush(queue, (seconds + cost, count + 1, onward))
            want |= {(start, end): (*best, legs[start].get(end)) for end, best in done.items() if end != start}
        found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.fastest_zone_routes(spark, root).collect()}
        assert found == want and found


def test_zone_legs_take_the_median_of_real_zones(spark):
    # Made-up trips in seconds: an even number from 1 to 2, and some that do not count.
    trips = [(1, 2, s) for s in (50, 10, 40, 20)] + [(2, 1, 7), (1, 1, 9), (1, 3, 9), (3, 1, 9), (1, 9, 9), (2, 1, 0)]
    keys = (spark.createDataFrame(trips, "pickup_location_id int, dropoff_location_id int, s int")
            .selectExpr("*", "timestamp_ntz'2024-01-01' AS pickup_datetime", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, s) AS dropoff_datetime"))
    zones = spark.createDataFrame([(1, "A"), (2, "B"), (3, "Unknown"), (4, None)], "locationid int, borough string")
    assert {tuple(r) for r in fleet.zone_legs(keys, zones).collect()} == {(1, 2, 20), (2, 1, 7)}
