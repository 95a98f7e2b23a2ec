"""Hard negatives for contrastive training, by search over sorted coordinates.

An anchor's best partners have a large inner product with it. The other rows
come to a task in order of falling length. Rows of similar length form a bucket, which
holds a sorted list of each coordinate. How large an inner product must be for
a place among the best bounds the angle between the two vectors, and so the range in which a
partner's value lies on the anchor's focus coordinates, those where the anchor is
largest. Only rows in all these ranges are compared in full.

Anchors are cut into blocks and all rows into stripes, and a task takes one
block with one stripe. It reads its stripe batch by batch and keeps the best
partners only, so its memory follows the block of anchors, and no label is too frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Entries become whole numbers floor(SCALE * c); those beyond the bound count as the bound.
SCALE, LARGEST = 256, 1 << 25
#: Anchors to a block, and the most rows to a stripe. With few rows, a stripe for each task has at least the last number.
BLOCK_ROWS, STRIPE_ROWS, LEAST_ROWS = 16_384, 1 << 22, 2_048
#: A bucket ends where a row is shorter than this share of its longest, but not before it has enough rows.
SIMILAR_LENGTH, BUCKET_ROWS = 0.9, 512
FOCUS = 4
SLACK = 1e-9
FIELDS = "cell int, width int, is_row boolean, length double, id bigint, label bigint, vector array<int>, "
BANDS = "bands array<struct<partner:bigint,low:bigint,high:bigint>>"


class _Bucket:
    """Rows of similar length with a sorted list of each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        self.longest, self.shortest = lengths[0], lengths[-1]
        self.units = rows / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, 0).T.copy()

    def candidates(self, unit: np.ndarray, focus: np.ndarray, length: float, least: float) -> np.ndarray:
        """Rows whose inner product with the anchor may reach ``least``."""
        partner = self.longest if least > 0 else self.shortest
        cosine = least / (length * partner) - SLACK if length * partner else (-1.0 if least <= 0 else 2.0)
        if cosine > 1:
            return np.zeros(0, np.int64)
        if cosine <= -1 or not self.shortest:
            return np.arange(len(self.ids))
        here = unit[focus]
        spread = np.sqrt(np.maximum((1 - here ** 2) * (1 - cosine ** 2), 0))
        low = np.where(here <= -cosine, -1, here * cosine - spread) - SLACK
        high = np.where(here >= cosine, 1, here * cosine + spread) + SLACK
        begin = [np.searchsorted(self.sorted[f], a) for f, a in zip(focus, low)]
        end = [np.searchsorted(self.sorted[f], b, "right") for f, b in zip(focus, high)]
        first = int(np.argmin(np.subtract(end, begin)))
        found = self.order[begin[first]:end[first], focus[first]]
        for k, f in enumerate(focus):
            if k != first and end[k] - begin[k] < len(self.ids):
                value = self.units[found, f]
                found = found[(value >= low[k]) & (value <= high[k])]
        return found


class _Block:
    """A block of anchors with the best partners found so far for each of their bands."""

    def __init__(self, anchors: list[pa.RecordBatch], most: int, same_label: bool):
        table = pa.Table.from_batches(anchors)
        self.most, self.same_label = most, same_label
        self.ids, self.labels = table["id"].to_pylist(), table["label"].to_numpy()
        self.rows, self.lengths = _matrix(table["vector"].combine_chunks()), table["length"].to_numpy()
        self.units = self.rows / np.maximum(self.lengths, 1)[:, None]
        self.focus = np.argsort(-np.abs(self.units), axis=1)[:, :FOCUS]
        self.bands = [[(b["partner"], b["low"], b["high"]) for b in bands] for bands in table["bands"].to_pylist()]
        nothing = np.zeros(0, np.int64)
        self.best = [[(nothing, nothing) for _ in bands] for bands in self.bands]

    def search(self, bucket: _Bucket) -> None:
        exact = self.lengths.max() * bucket.longest < 2 ** 53  # then doubles hold every partial sum
        rows = bucket.rows.astype(np.float64 if exact else np.int64)
        for k, best in enumerate(self.best):
            least = [max(low, scores[-1]) if len(scores) == self.most else low
                     for (_, low, _), (scores, _) in zip(self.bands[k], best)]
            at = bucket.candidates(self.units[k], self.focus[k], self.lengths[k], min(least, default=math.inf))
            label = bucket.labels[at]
            at = at[(label == self.labels[k]) & (bucket.ids[at] != self.ids[k]) if self.same_label else label != self.labels[k]]
            if not len(at):
                continue
            scores, ids = (rows[at] @ self.rows[k].astype(rows.dtype)).astype(np.int64), bucket.ids[at]
            for j, (_, _, high) in enumerate(self.bands[k]):
                fits = (scores >= least[j]) & (scores <= high)
                if fits.any():
                    both = [np.concatenate(pair) for pair in zip(best[j], (scores[fits], ids[fits]))]
                    first = np.lexsort((both[1], -both[0]))[:self.most]
                    best[j] = both[0][first], both[1][first]

    def found(self) -> pa.RecordBatch:
        rows = [(anchor, band[0], scores, ids) for anchor, bands, best in zip(self.ids, self.bands, self.best)
                for band, (scores, ids) in zip(bands, best)]
        count = [len(r[2]) for r in rows]
        nothing = np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([r[0] for r in rows], np.int64), count)),
             pa.array([r[1] for r, n in zip(rows, count) for _ in range(n)], pa.int64()),
             pa.array(np.concatenate([nothing, *(r[3] for r in rows)])),
             pa.array(np.concatenate([nothing, *(r[2] for r in rows)]))], ["anchor", "partner", "id", "score"])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


def _buckets(batch: pa.RecordBatch) -> Iterator[_Bucket]:
    """The buckets of a batch whose rows come in order of falling length."""
    ids, labels, lengths = (batch[c].to_numpy() for c in ("id", "label", "length"))
    rows, start = _matrix(batch["vector"]), 0
    while start < len(ids):
        shorter = np.searchsorted(-lengths, -SIMILAR_LENGTH * lengths[start], "right")
        stop = min(len(ids), max(int(shorter), start + BUCKET_ROWS))
        yield _Bucket(*(a[start:stop] for a in (ids, labels, rows, lengths)))
        start = stop


def _best_partners(rows: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """For each band of each anchor its first ``most`` rows of the same label, or of others: ``anchor, partner, id, score``.

    ``rows`` has ``width, length, id, label, vector``, and ``anchors`` has ``bands``
    besides: ranges of scores, each with the id of the partner that it comes from.
    """
    spark = rows.sparkSession
    n, queries = rows.count(), anchors.count()
    blocks = math.ceil(queries / BLOCK_ROWS) or 1
    busy = min(math.ceil(n / LEAST_ROWS), 2 * spark.sparkContext.defaultParallelism // blocks)
    stripes = max(1, busy, math.ceil(n / STRIPE_ROWS))

    def dealt(table: DataFrame, block: Column, stripe: Column) -> DataFrame:
        return table.withColumn("block", block).withColumn("stripe", stripe).withColumn(
            "cell", (F.col("block") * stripes + F.col("stripe")).cast("int"))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count))

    names = [f.split(" ")[0] for f in (FIELDS + BANDS).split(", ")]
    both = (dealt(anchors.withColumn("is_row", F.lit(False)), part(blocks), every(stripes)).select(*names)
            .unionByName(dealt(rows.withColumn("is_row", F.lit(True)), every(blocks), part(stripes))
                         .withColumn("bands", F.lit(None).cast(BANDS.removeprefix("bands "))).select(*names)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, block = None, [], None
        for batch in batches:
            key = batch["width"].to_numpy()
            kind = np.asarray(batch["is_row"].to_pylist(), bool)
            edges = [0, *(np.flatnonzero((np.diff(key) != 0) | np.diff(kind)) + 1).tolist(), len(key)]
            for start, stop in zip(edges, edges[1:]):
                if stop == start:
                    continue
                part, width = batch.slice(start, stop - start), key[start]
                if width != here:
                    if block:
                        yield block.found()
                    here, waiting, block = width, [], None
                if not kind[start]:
                    waiting.append(part)
                    continue
                if waiting and not block:
                    block = _Block(waiting, most, same_label)
                if block:
                    for bucket in _buckets(part):
                        block.search(bucket)
        if block:
            yield block.found()

    found = (both.repartitionById(blocks * stripes, F.col("cell")).sortWithinPartitions("width", "is_row", F.desc("length"))
             .mapInArrow(run, "anchor bigint, partner bigint, id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("anchor", "partner").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _prepared(vectors: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """Usable rows as whole numbers: ``width, length, id, label, vector``."""
    entry = F.col(f"`{vector}`")
    bad = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(entry, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
        c.cast("double") * SCALE))).cast("int"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    return (vectors.where((F.size(F.coalesce(entry, F.array())) > 0) & ~bad)
            .select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{label}`").cast("bigint").alias("label"), whole.alias("vector"))
            .where("id IS NOT NULL AND label IS NOT NULL")
            .select(F.size("vector").alias("width"), F.sqrt(squares).alias("length"), "id", "label", "vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its positives.

    The positives of an anchor are the ``positives`` rows of its label with the
    greatest inner product. For each of them, the negatives are the first
    ``negatives`` rows of other labels whose inner product is from ``low`` to ``high`` percent
    of the positive's. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Greater products come first, ties by smaller id.

    ``is_anchor`` is a condition on ``id``. Rows without an id, a label or a vector, and vectors that are
    empty or hold null or non-finite entries, take no part; vectors of different
    lengths are not compared. Of rows with the id of an anchor only one is the
    anchor, and none its positive. An anchor without positives or negatives has no rows.
    """
    rows = _prepared(vectors, key, label, vector)
    anchors = (rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("width", "length", "label", "vector")).alias("a"))
               .select("id", "a.*"))
    whole = F.array(F.struct(F.lit(None).cast("bigint").alias("partner"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    near = (_best_partners(rows, anchors.withColumn("bands", whole), positives, True)
            .select("anchor", F.col("id").alias("partner"), "score").checkpoint())
    percent = F.col("score").cast("decimal(20,0)")
    bands = (near.where("score >= 0").groupBy("anchor").agg(F.collect_list(F.struct(
        "partner", F.ceil(percent * low / 100).cast("bigint").alias("low"),
        F.floor(percent * high / 100).cast("bigint").alias("high"))).alias("bands")))
    asked = anchors.join(bands, anchors["id"] == bands["anchor"]).drop("anchor")
    return (_best_partners(rows, asked, negatives, False).withColumnRenamed("score", "negative_score")
            .join(near.withColumnRenamed("score", "positive_score"), ["anchor", "partner"])
            .select(F.col("anchor").alias("anchor_id"), F.col("partner").alias("positive_id"), "rank",
                    F.col("id").alias("negative_id"), "positive_score", "negative_score"))
