"""Graph algorithms over an edge DataFrame, iterated as DataFrame joins.

Vertices and edges stay distributed. Each iteration is a join of the edges
with the current vertex values and a grouped aggregate; the values are
checkpointed every few iterations (to the session's checkpoint directory)
so that the plan does not grow with the number of iterations and a lost
executor recomputes at most a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 5
#: No shortest path has as many edges as this.
MOST_LEGS = 1 << 20


def _settle(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.cache()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_iter: int = 300) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly.

    ``edges``: ``src, dst, weight``. Returns ``node, rank`` with ranks summing
    to one, iterated until the largest change relative to 1/N is below
    ``tol`` or ``max_iter`` steps. Each step is one job: the new ranks, their
    largest change and the mass of dangling nodes come out of one aggregate,
    and only those two numbers reach the driver.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).cache()
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
             .distinct()
             .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
             .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
             .cache())
    n = nodes.count()
    rank = nodes.withColumn("rank", F.lit(1.0 / n)).cache()
    dangling_mass = rank.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).collect()[0][0]
    for step in range(1, max_iter + 1):
        flow = (e.join(rank.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        teleport = (1 - damping) / n + damping * dangling_mass / n
        new = (nodes.join(flow, "node", "left")
               .select("node", "dangling",
                       (F.lit(teleport) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        new = _settle(new, step)
        stats = (new.join(rank.select("node", F.col("rank").alias("old")), "node")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                      F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("mass"))
                 .collect()[0])
        rank.unpersist()
        rank, dangling_mass = new, stats["mass"]
        if stats["delta"] * n < tol:
            break
    return rank.select("node", "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node's component, labelled by its smallest node id, and the component's size.

    ``edges``: ``src, dst`` (direction ignored). Labels spread to neighbours by
    a minimum each iteration until no label changes; the number of iterations
    is bounded by the graph's diameter.
    """
    both = (edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct().cache())
    label = both.select(F.col("src").alias("node")).distinct().withColumn("component", F.col("node")).cache()
    step = 0
    while True:
        step += 1
        offered = (both.join(label.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.min("component").alias("offer")))
        new = (label.join(offered, "node", "left")
               .select("node", F.least("component", F.coalesce("offer", "component")).alias("component")))
        new = _settle(new, step)
        changed = new.join(label.withColumnRenamed("component", "old"), "node").where(
            F.col("component") != F.col("old")).limit(1).count()
        label.unpersist()
        label = new
        if changed == 0:
            break
    sizes = label.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return label.join(sizes, "component").select("node", "component", "size")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """The cheapest way between every two nodes that are connected: ``src, dst, cost, legs``.

    ``edges``: ``src, dst, cost`` with positive whole costs. ``legs`` is the fewest edges of a way with that
    cost. Each iteration extends the ways that got cheaper in the last one by an edge, and it
    ends once there are none. The result grows with the square of the number of
    nodes, so this is for small graphs like that of the zones.
    """
    def best(ways: DataFrame) -> DataFrame:
        return ways.where("src != dst").groupBy("src", "dst").agg(F.min("weight").alias("weight")).checkpoint()

    # Cost and legs in one number, compared in this order, can be added and hash-aggregated.
    edges = best(edges.select("src", "dst", (F.col("cost").cast("bigint") * MOST_LEGS + 1).alias("weight")))
    onward = edges.select(F.col("src").alias("dst"), F.col("dst").alias("end"), F.col("weight").alias("more"))
    ways = cheaper = edges
    while not cheaper.isEmpty():
        longer = cheaper.join(onward, "dst").select("src", F.col("end").alias("dst"), (F.col("weight") + F.col("more")).alias("weight"))
        known, ways = ways, best(ways.unionByName(longer))
        cheaper = ways.join(known, ["src", "dst", "weight"], "left_anti").checkpoint()
    return ways.select("src", "dst", F.expr(f"weight div {MOST_LEGS}").alias("cost"), (F.col("weight") % MOST_LEGS).alias("legs"))
