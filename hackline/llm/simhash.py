"""Near-duplicate documents by SimHash fingerprints, linked through a Gray-order index.

A fingerprint has a bit for each position that is set in more than half of the
hashes of a text's word shingles. Texts link when their fingerprints differ in
few bits. Equal fingerprints collapse before the search, so copies cost nothing.

Fingerprints within ``d`` bits agree on at least one of ``d + 1`` stretches of
bits, so they meet in the group of that stretch and value; a group that is
still large is split again on its other bits. Within groups, fingerprints are
sorted by Gray rank, which puts similar ones side by side. Every few neighbours
share a node that holds the bits they have in common, upper nodes taking over
what their children share. A search adds up differences from the top down and
drops a whole node once they exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hackline.llm.components import component_labels, local_components
from hackline.llm.text import map_texts, tokens

BITS = 64
SEED = 42
#: Groups beyond this size are split on further bits, in at most ``MAX_SPLITS`` rounds.
GROUP_SIZE = 2048
MAX_SPLITS = 3
#: Children of an index node, and pairs of fingerprint and node that are open at once.
FAN_OUT = 8
OPEN_PAIRS = 1 << 17


def _fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    hashes: list[int] = []
    sizes = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        found = tokens(text)
        if not found:
            continue
        joined = b" ".join(found)
        starts = [0]
        for word in found:
            starts.append(starts[-1] + len(word) + 1)
        ends = starts[shingle:] or starts[-1:]
        sizes[k] = len(ends)
        hashes += [xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends)]
    prints = np.zeros(len(texts), np.uint64)
    if hashes:
        some = np.flatnonzero(sizes)
        packed = np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
        ends = np.cumsum(sizes[some])
        for k, start, end in zip(some, ends - sizes[some], ends):
            ones = np.zeros(BITS, np.int64)
            for at in range(start, end, 1 << 16):
                ones += np.unpackbits(packed[at:min(end, at + (1 << 16))], axis=1).sum(0, dtype=np.int32)
            prints[k] = np.packbits(2 * ones > end - start).view(">u8")[0]
    return prints.view(np.int64)


def fingerprints(docs: DataFrame, shingle: int = 3, keep: Sequence[str] = ("doc_id",),
                 text: str = "text") -> DataFrame:
    """Adds ``simhash``, a bigint, to every document.

    Shingles are ``shingle`` consecutive words between white space, repeats
    included; a shorter text is one shingle, and a text without words has
    fingerprint zero.
    """
    return map_texts(docs, "simhash bigint", lambda t: (_fingerprints(t, shingle),), keep, text)


class GrayIndex:
    """Groups of fingerprints as trees of shared bits over Gray-sorted neighbours."""

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        rank = prints.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        order = np.lexsort((rank, group))
        self.prints = prints[order]
        self.root = np.unique(group[order], return_inverse=True)[1]
        # Per level: the bits that a node's members share, their pattern, and its first children.
        owner, shared, pattern = self.root, np.full(len(prints), ~np.uint64(0)), self.prints
        self.levels = [[shared, pattern, np.arange(len(prints) + 1)]]
        while len(owner) > self.root[-1] + 1:
            inner = np.arange(len(owner)) - np.searchsorted(owner, owner)
            begin = np.flatnonzero(inner % FAN_OUT == 0)
            ones = np.bitwise_and.reduceat(pattern & shared, begin)
            shared = ones | np.bitwise_and.reduceat(~pattern & shared, begin)
            owner, pattern = owner[begin], ones
            self.levels.append([shared, pattern, np.append(begin, len(inner))])
        for below, above in zip(self.levels, self.levels[1:]):  # what a parent has, its children leave out
            below[0] = below[0] & ~np.repeat(above[0], np.diff(above[2]))

    def pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of one group within ``distance`` bits of each other, the later one first."""
        every = np.arange(len(self.prints))
        open_ = [(len(self.levels) - 1, every, self.root, np.zeros(len(every), np.int64))]
        while open_:
            level, query, node, differ = open_.pop()
            if len(query) > OPEN_PAIRS:
                half = len(query) // 2
                open_ += [(level, query[s], node[s], differ[s]) for s in (slice(half), slice(half, None))]
                continue
            own, pattern, begin = self.levels[level]
            differ = differ + np.bitwise_count((self.prints[query] ^ pattern[node]) & own[node])
            near = differ <= distance
            query, node, differ = query[near], node[near], differ[near]
            if not level:
                later = node < query
                yield query[later], node[later]
                continue
            size = np.diff(begin)[node]
            child = np.arange(size.sum()) + np.repeat(begin[node] - np.cumsum(size) + size, size)
            open_.append((level - 1, np.repeat(query, size), child, np.repeat(differ, size)))


def _stretches(mask: int, parts: int) -> list[int]:
    """``mask`` extended by each of ``parts`` stretches of its free bits, as signed numbers."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    made = (mask | sum(1 << b for b in free[len(free) * k // parts:len(free) * (k + 1) // parts])
            for k in range(parts))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in made]


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a, b`` that connect all fingerprints linked within ``distance`` bits.

    ``prints`` has distinct ``simhash`` values. A group gives the links of a
    spanning tree, not all its pairs.
    """
    parts = distance + 1
    masks, ready = {0: _stretches(0, parts)}, []
    open_ = prints.select("simhash", F.lit(0).cast("bigint").alias("mask"))
    for split in range(MAX_SPLITS):
        split_by = F.coalesce(*(F.when(F.col("mask") == m, F.array(*map(F.lit, to)).cast("array<bigint>")) for m, to in masks.items()))
        open_ = (open_.select("simhash", F.explode(split_by).alias("mask"))
                 .select("simhash", "mask", F.col("simhash").bitwiseAND(F.col("mask")).alias("value")).distinct())
        sizes = open_.groupBy("mask", "value").count().where("count > 1")
        sized = open_.join(sizes, ["mask", "value"])
        last = split == MAX_SPLITS - 1
        ready.append(sized if last else sized.where(F.col("count") <= GROUP_SIZE))
        open_ = sized.where(F.col("count") > GROUP_SIZE).select("simhash", "mask").checkpoint()
        if last or open_.isEmpty():
            break
        masks = {m: _stretches(m % (1 << BITS), parts) for to in masks.values() for m in to}
    groups = reduce(DataFrame.unionByName, ready).select("mask", "value", "simhash")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        mask, value, simhash = (c.to_numpy() for c in pa.Table.from_batches(batches).columns)
        group = np.unique(np.stack([mask, value]), axis=1, return_inverse=True)[1].ravel()
        index = GrayIndex(group, simhash.view(np.uint64))
        every = np.arange(len(group))
        label = every
        for a, b in index.pairs(distance):
            label = local_components(len(label), np.concatenate([every, a]), np.concatenate([label, b]))
        linked = np.flatnonzero(label != every)
        found = index.prints.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[label[linked]])], ["a", "b"])

    return groups.repartition("mask", "value").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, keep: Sequence[str] = ("doc_id",),
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """Adds ``simhash`` and ``component_id``, the smallest ``key`` that a document reaches.

    Every row stays, repeated ones too. Rows without a key still link others;
    a component with no key at all has a null ``component_id``.
    """
    kept = [c for c in keep if c.lower() not in ("simhash", "component_id")]
    marked = fingerprints(docs.withColumn("_key", F.col(f"`{key}`")), shingle, [*kept, "_key"], text).checkpoint()
    classes = marked.groupBy("simhash").agg(F.min("_key").alias("first"))
    linked = component_labels(near_links(classes.select("simhash"), distance))
    classes = (classes.join(linked.withColumnRenamed("node", "simhash"), "simhash", "left")
               .select("simhash", "first", F.coalesce("component", "simhash").alias("component")))
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(firsts, "component").select("simhash", "component_id")
    return marked.join(named, "simhash").select(*(F.col(f"`{c}`") for c in kept), "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: the one of smallest key, then of smallest text hash.

    Rows without a key come last. Of rows that repeat key and text, one stays.
    """
    who = F.struct(F.col(f"`{key}`").isNull().alias("unnamed"), F.col(f"`{key}`").alias("key"),
                   F.xxhash64(F.col(f"`{text}`")).alias("text"))
    named = docs.withColumn("_who", F.to_json(who)).withColumn("_order", who)
    marked = near_duplicates(named, shingle, distance, ("_who", "_order"), text, "_order")
    kept = marked.where("_order <=> component_id").groupBy("_who").count().checkpoint()
    single = named.join(kept.where("count = 1"), "_who", "left_semi")
    repeated = named.join(kept.where("count > 1"), "_who", "left_semi").dropDuplicates(["_who"])
    return single.unionByName(repeated).drop("_who", "_order")
