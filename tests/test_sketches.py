"""Approximate answers checked against exact brute-force answers."""

from __future__ import annotations

import math


def test_heavy_hitters_on_built_rows(spark):
    from hackline.operators.sketches import heavy_hitters
    # Made-up pairs for the test: one pair holds a third of the rows.
    rows = [(1, 2)] * 300 + [(i % 50, i % 7) for i in range(600)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = {(r[0], r[1]): r[2] for r in heavy_hitters(df, ["a", "b"], 0.05).collect()}
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    assert got == {k: v for k, v in exact.items() if v >= 0.05 * len(rows)}
