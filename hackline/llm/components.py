"""Connected components: of pairs within one task, and of an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n-1 linked by pairs (a, b), the smallest row that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``edges`` has two columns of one type, in any order and with repeats; a pair
    of equal nodes or with a null is no link, and an empty table gives an empty
    one. Links are rewired step by step until every node points straight at its
    component's smallest node (alternating large-star and small-star steps),
    which takes few steps even for long chains. Each step is checkpointed.
    """
    x, y = (F.col(f"`{c}`") for c in edges.columns)
    links = (edges.where(x != y).select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        seen = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (both.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        links = (large.join(least, "high")
                 .select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("s"))
                 .select("s.high", F.col("s.least").alias("low")).where("high != low").distinct().checkpoint())
