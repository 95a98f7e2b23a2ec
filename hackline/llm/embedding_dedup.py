"""Near-duplicate vectors by sorted projection passes.

A pass gives each vector a string of random hash bits, one per random plane,
and sorts by them. Vectors at a small angle share most bits and so tend to
stand close together; every vector is compared with its neighbours in a window
of bounded length, and pairs that reach the threshold are links. Further
passes with other planes find what one pass separates. How many passes it takes follows from
the number of vectors, the window and the threshold.

In a dense group the bits hardly narrow down a vector's neighbours, and the
passes can miss its few links. It shows in the sorted order: even the vector at the
far end of the window still shares many bits. Such vectors are compared afterwards
with each other, tile by tile, unless tiles are surely too far apart or in one large
group already. Vectors that do not cluster are left out of that, so the work does
not grow with all their pairs.

Links are counted last within each connected group, cut into tiles. A
tile has a centre and a radius, and two tiles whose members must all be linked,
or cannot be, are settled by their sizes alone. So a large group of copies is
counted without comparing its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackline.llm.components import component_labels, local_components

THRESHOLD = 0.93
HASH_BITS = 60
#: Each vector is compared with at least this many before it in each pass.
WINDOW = 64
#: The chance that all passes together miss a pair right at the threshold.
MISSED = 0.02
#: A vector whose own chance to miss a partner is above this, well over the planned one, is compared exactly.
MISSED_LOCALLY = 0.03
#: Vectors to a sorted partition, and about how many to a tile.
PARTITION_ROWS = 50_000
TILE_ROWS = 512
#: Angles closer to the limit than this are settled by comparing the vectors.
SLACK = 1e-6


def _units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def _hashed(vectors: DataFrame, passes: int) -> DataFrame:
    """Each vector once per pass, with its hash bits as a number."""
    powers = 1 << np.arange(HASH_BITS, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                units = _units(part.column(2))
                for k in range(passes):
                    planes = np.random.default_rng([k, int(size)]).standard_normal((int(size), HASH_BITS))
                    key = ((units @ planes) > 0) @ powers
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), k), pa.int32()), pa.array(key), *part.columns],
                        ["turn", "hash", *part.schema.names])

    id_type = vectors.schema["id"].dataType.simpleString()
    vector_type = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"turn int, hash bigint, id {id_type}, class string, vector {vector_type}")


def _shared_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bits of two hashes agree."""
    return HASH_BITS - np.frexp((a ^ b).astype(float))[1]


def near_links(vectors: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """What the passes find among ``vectors`` (id, class, vector).

    Pairs ``a, b`` of ids that connect all linked vectors, and the ``id`` of those in
    regions so dense that the passes may have missed a link.
    """
    largest = vectors.groupBy("class").count().agg(F.max("count"), F.sum("count")).first()
    agree = 1 - math.acos(threshold) / math.pi
    together = agree ** max(1.0, math.log2(max(2, largest[0] or 0) / WINDOW))
    passes = math.ceil(math.log(MISSED) / math.log(1 - together))
    parts = 1 + (largest[1] or 0) * passes // PARTITION_ROWS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if carried is None else [carried, batch]).combine_chunks()
            place = np.unique(np.stack([table["turn"].to_numpy().astype(str), table["class"].to_numpy().astype(str)]),
                              axis=1, return_inverse=True)[1].ravel()
            later, earlier, sides, chances = [], [], [], []
            hashes, fresh = table["hash"].to_numpy(), table.num_rows - batch.num_rows
            for start, stop in _runs(place):
                # A partner that shares more bits than the far end of the window does lies within it.
                far = np.arange(max(start + WINDOW, fresh), stop)
                missed = np.log1p(-agree ** np.minimum(HASH_BITS, _shared_bits(hashes[far], hashes[far - WINDOW]) + 1))
                sides += [far, far - WINDOW]
                chances += [missed, missed]
                units = _units(table["vector"].slice(start, stop - start))
                for at in range(0, len(units), WINDOW):
                    low = max(0, at - WINDOW)
                    near = units[at:at + WINDOW] @ units[low:at + WINDOW].T >= threshold
                    a, b = np.nonzero(near)
                    before = b + low < a + at
                    later.append(a[before] + at + start)
                    earlier.append(b[before] + low + start)
            label = local_components(table.num_rows, np.concatenate(later), np.concatenate(earlier))
            linked = np.flatnonzero(label != np.arange(len(label)))
            ids, sides = table["id"].combine_chunks(), np.concatenate(sides)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.concatenate([linked, sides]))),
                 pa.concat_arrays([ids.take(pa.array(label[linked])), pa.nulls(len(sides), ids.type)]),
                 pa.concat_arrays([pa.nulls(len(linked), pa.float64()), pa.array(np.concatenate(chances))])], ["a", "b", "missed"])
            carried = table.slice(max(0, table.num_rows - WINDOW)).to_batches()[0]

    id_type = vectors.schema["id"].dataType.simpleString()
    order = ["turn", "class", "hash", "id"]
    found = (_hashed(vectors, passes).repartitionByRange(parts, *order).sortWithinPartitions(*order)
             .mapInArrow(compare, f"a {id_type}, b {id_type}, missed double").checkpoint())
    dense = (found.where("missed is not null").groupBy(F.col("a").alias("id"))
             .agg((F.avg("missed") * passes).alias("missed")).where(F.col("missed") > math.log(MISSED_LOCALLY)).select("id"))
    return found.where("missed is null").select("a", "b"), dense


def _tile_pairs(members: DataFrame, group: str) -> DataFrame:
    """All pairs of tiles of each group: the angle of their centres, and ``reach``, the sum of their radii."""
    def outline(table: pa.Table) -> pa.Table:
        units = _units(table["vector"])
        centre = units.mean(0)
        centre /= max(np.linalg.norm(centre), 1e-300)
        radius = np.arccos(np.clip((units @ centre).min(), -1, 1))
        return pa.table({group: table[group][:1], "tile": table["tile"][:1],
                         "centre": pa.array([centre.tolist()]), "radius": [radius], "n": [len(units)]})

    types = dict(members.dtypes)
    tiles = members.groupBy(group, "tile").applyInArrow(
        outline, f"{group} {types[group]}, tile {types['tile']}, centre array<double>, radius double, n bigint").checkpoint()
    other = tiles.select(group, *(F.col(c).alias(f"other_{c}") for c in ("tile", "centre", "radius", "n")))
    cosine = F.aggregate(F.zip_with("centre", "other_centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return tiles.join(other, group).select(
        group, "tile", "other_tile", "other_n", (F.col("radius") + F.col("other_radius")).alias("reach"),
        F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))).alias("angle"))


def missed_links(vectors: DataFrame, groups: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs ``a, b`` that connect all components with linked members.

    ``vectors``: id, class, vector. ``groups``: id, component; a vector without one is its own.
    """
    total = vectors.count()
    sample = (vectors.orderBy(F.xxhash64("id"), "id").limit(math.ceil(min(total / TILE_ROWS, total ** 0.5)))
              .select("class", "vector").collect())
    pivots = {c: _units(pa.array([r["vector"] for r in sample if r["class"] == c])) for c in {r["class"] for r in sample}}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, classes = np.full(batch.num_rows, -1), batch["class"].to_numpy(zero_copy_only=False)
            for name in pivots.keys() & {*classes}:
                rows = np.flatnonzero(classes == name)
                near[rows] = (_units(batch["vector"].take(pa.array(rows))) @ pivots[name].T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int64())], [*batch.schema.names, "pivot"])

    large = (groups.groupBy("component").count().where(F.col("count") >= TILE_ROWS)
             .select("component", F.monotonically_increasing_id().alias("large")).checkpoint())
    members = (vectors.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
               .join(F.broadcast(large), "component", "left")
               .select("class", "id", "component", F.coalesce("large", F.lit(-1)).alias("large"), "vector"))
    types = dict(members.dtypes)
    members = members.mapInArrow(place, ", ".join(f"{c} {t}" for c, t in types.items()) + ", pivot bigint").checkpoint()
    cell = ["class", "large", "pivot"]
    sizes = members.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"))
    members = members.join(F.broadcast(sizes), cell).select(
        "class", F.concat_ws(":", *(F.col(c).cast("string") for c in ("large", "pivot")),
                             F.pmod(F.xxhash64("id"), "parts").cast("string")).alias("tile"),
        "component", "vector").checkpoint()

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = np.nonzero(_units(left["vector"]) @ _units(right["vector"]).T >= threshold)
        both = pa.chunked_array([*left["component"].chunks, *right["component"].chunks]).combine_chunks().dictionary_encode()
        code = both.indices.to_numpy()
        a, b = code[a], code[b + left.num_rows]
        label = local_components(len(both.dictionary), a[a != b], b[a != b])
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": both.dictionary.take(pa.array(linked)), "b": both.dictionary.take(pa.array(label[linked]))})

    group, other_group = (F.substring_index(c, ":", 1) for c in ("tile", "other_tile"))
    open_ = (_tile_pairs(members, "class")
             .where((F.col("tile") <= F.col("other_tile")) & ((group != other_group) | (group == "-1"))
                    & (F.col("angle") - F.col("reach") <= math.acos(threshold) + SLACK))
             .select("class", "tile", "other_tile").checkpoint())
    left = members.join(open_, ["class", "tile"])
    right = members.withColumnRenamed("tile", "other_tile").join(open_, ["class", "other_tile"])
    right = right.select(*(F.col(c).alias(c) for c in right.columns))
    key = ["class", "tile", "other_tile"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, f"a {types['id']}, b {types['id']}")


def count_links(members: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``id, n_links``: how many others of its component each vector is linked with.

    ``members``: id, component, vector. Pairs of tiles are settled by centre and
    radius where possible, and by comparing their vectors otherwise.
    """
    limit = math.acos(threshold)
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("tiles"))
    members = (members.join(sizes, "component")
               .select("component", F.pmod(F.xxhash64("id"), "tiles").alias("tile"), "id", "vector").checkpoint())

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        near = _units(left["vector"]) @ _units(right["vector"]).T >= threshold
        return pa.table({"id": left["id"], "n": pa.array(near.sum(1), pa.int64())})

    id_type = members.schema["id"].dataType.simpleString()
    pairs = _tile_pairs(members, "component")
    surely = F.col("angle") + F.col("reach") < limit - SLACK
    never = F.col("angle") - F.col("reach") > limit + SLACK
    whole = pairs.where(surely).groupBy("component", "tile").agg(F.sum("other_n").alias("n"))
    open_ = pairs.where(~surely & ~never).select("component", "tile", "other_tile")
    left = members.join(open_, ["component", "tile"])
    right = members.withColumnRenamed("tile", "other_tile").join(open_, ["component", "other_tile"])
    right = right.select(*(F.col(c).alias(c) for c in right.columns))
    key = ["component", "tile", "other_tile"]
    compared = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, f"id {id_type}, n bigint")
    counts = members.join(whole, ["component", "tile"]).select("id", "n").unionByName(compared)
    return counts.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, key: str = "vec_id",
                    vector: str = "embedding", label: str = "label", exact: bool = False) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors link if their labels are equal and not null and their cosine
    reaches the threshold. Null, zero and non-finite vectors, those of different
    lengths and rows without a key link with nothing. ``component_id`` is the
    smallest key that a vector reaches, and ``kept`` marks it. Where rows repeat
    a key, the greatest of their label and vector counts, and all get its result.

    A pair right at the threshold is missed with a chance of a few percent, a closer one more
    rarely. ``exact`` misses none, but compares all pairs of a label where vectors do not cluster.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").alias("label"),
                          F.col(f"`{vector}`").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
              .groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"))
              .select("id", F.concat_ws(":", F.size("row.vector"), "row.label").alias("class"), "row.vector").checkpoint())
    links, dense = near_links(usable, threshold)
    groups = component_labels(links).withColumnRenamed("node", "id").checkpoint()
    missed = missed_links(usable if exact else usable.join(dense, "id"), groups, threshold).checkpoint()
    if not missed.isEmpty():
        groups = component_labels(groups.toDF("a", "b").unionByName(missed)).withColumnRenamed("node", "id").checkpoint()
    counts = count_links(groups.join(usable, "id").select("id", "component", "vector"), threshold)
    found = rows.select("id").join(groups.join(counts, "id"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
