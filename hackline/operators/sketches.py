"""Approximate aggregates that merge partially and keep bounded memory per group.

* distinct counts: HyperLogLog sketches (Apache DataSketches) built per task
  and unioned across tasks, so no key set is ever shuffled whole;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: a frequent-items summary (Misra-Gries style, at most 1/s
  counters per task) proposes candidates, and one more pass counts only them;
* sampling: independent per-row Bernoulli draws from a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the HLL sketch size; 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14


def row_fingerprint(cols: list[str]) -> Column:
    """A 64-bit hash of the fields plus a mask of which are NULL, so NULL equals NULL
    and a NULL never collides with a value."""
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return F.xxhash64(*[F.col(c) for c in cols], mask)


def approx_distinct(df: DataFrame, group_cols: list[str], key_cols: list[str],
                    name: str = "approx_distinct", lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct ``key_cols`` tuples per group.

    Below a few hundred distinct values per group the sketch still holds the
    hashes themselves, so small counts come out exact.
    """
    sketch = F.hll_sketch_agg(row_fingerprint(key_cols), lg_k)
    return (df.groupBy(*group_cols).agg(sketch.alias("_sketch"))
            .select(*group_cols, F.hll_sketch_estimate("_sketch").cast("bigint").alias(name)))


def approx_quantiles(df: DataFrame, group_col: str, value_col: str, probs: dict[str, float],
                     accuracy: int = 1000) -> DataFrame:
    """Per group: exact row count and approximate quantiles (rank error at most n / accuracy)."""
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.percentile_approx(value_col, p, accuracy).alias(name) for name, p in probs.items()])


def heavy_hitters(df: DataFrame, cols: list[str], threshold: float, slack: float = 0.1) -> DataFrame:
    """Every ``cols`` tuple holding at least ``threshold`` of the rows, with its exact count.

    A frequent-items pass at support ``threshold * (1 - slack)`` returns a
    candidate list of at most ``1 / support`` tuples that contains every
    tuple above the support (it may hold a few below). A second pass counts
    only the candidates through a broadcast semi-join, whose size that bound
    proves; the threshold is then applied to exact counts.
    """
    support = threshold * (1.0 - slack)
    packed = df.select(F.struct(*cols).alias("_k"))
    found = packed.stat.freqItems(["_k"], support).collect()[0][0]
    spark = df.sparkSession
    total = df.count()
    if not found:
        return df.select(*cols).limit(0).withColumn("trips", F.lit(0).cast("bigint"))
    candidates = spark.createDataFrame([tuple(r) for r in found], df.select(*cols).schema)
    counted = (df.join(F.broadcast(candidates), [df[c].eqNullSafe(candidates[c]) for c in cols], "left_semi")
               .groupBy(*cols).agg(F.count(F.lit(1)).alias("trips")))
    return counted.where(F.col("trips") >= F.lit(threshold * total))


def draw_stored_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of stored Parquet files kept with probability ``fraction``, without a shuffle.

    ``df`` reads the files directly. A row is drawn by a hash of the seed, its file's name
    and size, and its place in the file. So equal rows have draws of their own, and the same
    seed and files give the same sample, however Spark splits the files.
    """
    million = 1_000_000
    place = [F.col(f"_metadata.{c}") for c in ("file_name", "file_size", "row_index")]
    return df.where(F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(million)) < int(fraction * million))
