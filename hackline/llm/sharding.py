"""Cut a table into shards of bounded size by extendible hashing.

Every row has a hash, and a shard holds the rows whose hash begins with certain
bits. Everything starts in one bucket. A bucket over the byte limit splits on
its next bit, and only that one, so small buckets keep short prefixes. Rows whose
key alone is over the limit are hashed by row. The
directory comes from a small table of byte counts per cell of hash bits; it
looks up the shard of each row by those bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 64
#: Cells of the directory are this many bits finer than an even split needs.
SPARE_BITS = 3


def _bits(key: str) -> Column:
    return F.lpad(F.bin(F.xxhash64(F.col(f"`{key}`"))), HASH_BITS, "0")


def _cells(sized: DataFrame, depth: int) -> DataFrame:
    """Bytes of each cell of ``depth`` hash bits, and whether a further bit could split it."""
    return (sized.groupBy(F.substring("bits", 1, depth).alias("cell"))
            .agg(F.sum("bytes").alias("bytes"), (F.min("bits") != F.max("bits")).alias("divisible")).checkpoint())


def _assign(df: DataFrame, sized: DataFrame, cells: DataFrame, depth: int, limit: int, key: str, name: str) -> DataFrame:
    """Adds the shard of every row, splitting only buckets over the limit; ``name`` begins the shards' names."""
    while depth < HASH_BITS and not cells.where((F.col("bytes") > limit) & F.col("divisible")).isEmpty():
        depth = min(HASH_BITS, depth + SPARE_BITS)
        cells = _cells(sized, depth)
    buckets = cells.select("cell", "bytes", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(depth)), lambda n: F.substr("cell", F.lit(1), n))).alias("prefix"))
    sums = buckets.groupBy("prefix").agg(F.sum("bytes").alias("shard_bytes"))
    split = (F.col("shard_bytes") > limit) & (F.length("prefix") < depth)
    parents = sums.where(split).select(F.col("prefix").alias("parent"))
    parent = F.substr("prefix", F.lit(1), F.length("prefix") - 1)
    shards = sums.where(~split & (F.col("prefix") == "")).unionByName(
        sums.where(~split & (F.col("prefix") != "")).join(parents, parent == F.col("parent"), "left_semi"))
    directory = (buckets.select("cell", "prefix").join(shards, "prefix")
                 .select("cell", F.concat(F.lit(name), "prefix").alias("shard"), "shard_bytes"))
    return (df.withColumn("_cell", F.substring(_bits(key), 1, depth))
            .join(directory, F.col("_cell") == F.col("cell")).drop("_cell", "cell"))


def assign_shards(df: DataFrame, limit: int, key: str = "doc_id", size: Column | None = None) -> DataFrame:
    """Adds ``shard`` and ``shard_bytes`` to every row. Only a shard of one row may exceed ``limit``.

    ``size`` gives the bytes of a row, by default those of ``text``; null counts
    as 0. Rows with equal keys, null ones too, stay together in a shard named 'b' and its hash bits,
    unless they exceed the limit by themselves. Those are sharded by row instead, under names
    that begin with 'r'. Columns of the same names are replaced.
    """
    df = df.drop("shard", "shard_bytes")
    size = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0)).cast("bigint")

    def start(rows: DataFrame, by: str) -> tuple[DataFrame, DataFrame, int]:
        sized = rows.select(_bits(by).alias("bits"), size.alias("bytes"))
        total = sized.agg(F.sum("bytes")).first()[0] or 0
        depth = min(HASH_BITS, math.ceil(math.log2(total / limit)) + SPARE_BITS) if total > limit else 0
        return sized, _cells(sized, depth), depth

    sized, cells, depth = start(df, key)
    crowded = cells.where(F.col("bytes") > limit)
    if crowded.isEmpty():
        return _assign(df, sized, cells, depth, limit, key, "b")
    # There are fewer keys over the limit than shards.
    large = (sized.join(crowded, F.substring("bits", 1, depth) == F.col("cell"), "left_semi")
             .groupBy("bits").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > limit).select("bits").checkpoint())
    kept = df.join(large, _bits(key) == F.col("bits"), "left_anti")
    # Row numbers differ from run to run, so they are stored before they are used.
    apart = df.join(large, _bits(key) == F.col("bits"), "left_semi").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    return (_assign(kept, *start(kept, key), limit, key, "b")
            .unionByName(_assign(apart, *start(apart, "_row"), limit, "_row", "r").drop("_row")))


def shard_loads(shards: DataFrame, numbers: DataFrame, text: str = "text") -> DataFrame:
    """Documents and bytes of text of every shard, to see whether shards load evenly.

    ``shards`` has a column ``shard``, as stored tables of shards do, and ``numbers`` names all
    shards there should be in a column of that name, so that empty ones count. ``relative_load`` is
    a shard's bytes over the mean of all: 1 for an even load, null if no shard holds any text.
    """
    held = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("documents"),
                                       F.sum(F.octet_length(F.col(f"`{text}`")).cast("bigint")).alias("bytes"))
    loads = numbers.join(held, "shard", "left").select(
        "shard", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("documents", "bytes"))).checkpoint()
    mean = loads.agg(F.avg("bytes")).first()[0] or None
    return loads.withColumn("relative_load", F.col("bytes") / F.lit(mean).cast("double"))


def write_shards(df: DataFrame, path: str, limit: int, key: str = "doc_id", size: Column | None = None) -> None:
    """Write a table as Parquet with one folder, holding one file, for each shard."""
    sharded = assign_shards(df, limit, key, size).drop("shard_bytes")
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
