"""Find and remove passages of evaluation benchmarks in training documents.

Each task gathers its documents into shards of a few megabytes and builds an
FM-index over a shard's words: the words in front of its sorted suffixes, held
in a wavelet tree that counts any word before any place in a few steps. All
test phrases are searched at once, backwards from their last words. Occurrences
are located by walking to the nearest sampled suffix position, and overlapping
ones merge into spans. The documents are never shuffled.

A phrase is ``window`` consecutive words of a test item, or the whole item if
it is shorter. Words in no test item cannot be part of an occurrence, so a
shard's index leaves out stretches between them that are too short for any phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackline.llm.text import WORD, map_texts, words

#: Test items are broadcast in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20
#: Every so many suffixes, one keeps its position.
SAMPLE_EVERY = 8


class Phrases:
    """The distinct phrases of a block of test items, as rows of word codes."""

    def __init__(self, items: Sequence[tuple[int | None, str | None]], window: int):
        self.codes: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            coded = [self.codes.setdefault(w, len(self.codes) + 1) for w in words(text or "")]
            for start in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(tuple(coded[start:start + window]), set()).update(
                    () if item is None else (item,))
        self.items = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.rows, owners):
            row[window - len(phrase):] = phrase


class ShardIndex:
    """FM-index of a sequence of codes of at least 1, where 0 ends each stretch."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        order = self._suffix_order(codes)
        self.size = len(codes)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=n_codes + 1))])
        before = codes[order - 1]
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.position = np.where(sampled, order, -1)
        self.levels = []
        for shift in reversed(range(n_codes.bit_length())):
            bit = (before >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self.levels.append((shift, ones, self.size - ones[-1]))
            before = np.concatenate([before[bit == 0], before[bit == 1]])

    @staticmethod
    def _suffix_order(codes: np.ndarray) -> np.ndarray:
        """Sort suffixes by twice as many codes each time; every end counts as distinct."""
        ends = codes == 0
        rank = np.where(ends, np.cumsum(ends), codes + ends.sum())
        step = 1
        while True:
            ahead = np.zeros_like(rank)
            ahead[:-step] = rank[step:]
            key = rank * (rank.max() + 1) + ahead
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[1], np.diff(key[order]) != 0])
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(fresh)
            if fresh.all():
                return order
            step *= 2

    def count_before(self, code: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each code stands before each place of the preceding words."""
        low, high = np.zeros_like(place), place
        for shift, ones, zeros in self.levels:
            one = (code >> shift) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def code_at(self, place: np.ndarray) -> np.ndarray:
        code = np.zeros_like(place)
        for _, ones, zeros in self.levels:
            bit = ones[place + 1] - ones[place]
            code = 2 * code + bit
            place = np.where(bit == 1, zeros + ones[place], place - ones[place])
        return code

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that start with each phrase."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for column in reversed(phrases.T):
            live = np.flatnonzero((column > 0) & (high > low))
            code = column[live]
            low[live] = self.first[code] + self.count_before(code, low[live])
            high[live] = self.first[code] + self.count_before(code, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Positions of sorted suffixes, by steps back to a sampled one."""
        suffix, steps = suffix.copy(), np.zeros_like(suffix)
        while len(walk := np.flatnonzero(self.position[suffix] < 0)):
            code = self.code_at(suffix[walk])
            suffix[walk] = self.first[code] + self.count_before(code, suffix[walk])
            steps[walk] += 1
        return self.position[suffix] + steps


def _find(texts: list[str], phrases: Phrases) -> tuple[list, ...]:
    """Per text: words, words hit, items found and the merged spans in characters."""
    found = [words(t) for t in texts]
    n_words = np.array([len(w) for w in found], np.int64)
    codes = np.fromiter(chain.from_iterable(chain(map(phrases.codes.get, w, repeat(0)), (0,)) for w in found),
                        np.int64, n_words.sum() + len(texts))
    starts = np.concatenate([[0], np.cumsum(n_words + 1)[:-1]])
    n_hit, items = np.zeros(len(texts), np.int64), [[] for _ in texts]
    spans: list[list[dict[str, int]]] = [[] for _ in texts]
    stretch = np.diff(np.flatnonzero(codes == 0), prepend=-1)
    kept = np.flatnonzero(np.repeat(stretch > phrases.lengths.min(initial=len(codes)), stretch))
    if not len(kept):
        return n_words, n_hit, items, spans
    index = ShardIndex(codes[kept], len(phrases.codes))
    low, high = index.search(phrases.rows)
    phrase = np.repeat(np.arange(len(low)), high - low)
    suffix = np.arange(len(phrase)) + np.repeat(high - np.cumsum(high - low), high - low)
    begin = kept[index.locate(suffix)]
    edge = np.bincount(begin, minlength=len(codes) + 1)
    edge -= np.bincount(begin + phrases.lengths[phrase], minlength=len(codes) + 1)
    hit = np.cumsum(edge)[:-1] > 0
    n_hit = np.add.reduceat(hit, starts, dtype=np.int64)
    doc = np.searchsorted(starts, begin, side="right") - 1
    for d, p in np.unique(np.stack([doc, phrase]), axis=1).T.tolist():
        items[d].extend(phrases.items[p])
    for d in np.flatnonzero(n_hit).tolist():
        items[d] = sorted(set(items[d]))
        flag = np.concatenate([[0], hit[starts[d]:starts[d] + n_words[d]], [0]]).astype(np.int8)
        place = [m.span() for m in re.finditer(WORD, texts[d])]
        spans[d] = [{"start": place[a][0], "end": place[b - 1][1]} for a, b in
                    zip(np.flatnonzero(np.diff(flag) > 0).tolist(), np.flatnonzero(np.diff(flag) < 0).tolist())]
    return n_words, n_hit, items, spans


def _blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[Broadcast]:
    """The test items as broadcast blocks, each of a bounded size."""
    items = items.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes) or 1
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        yield items.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in rows], window))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10,
                       keep: Sequence[str] = ("doc_id",), text: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with the test items found in it and where.

    ``items`` has ``item_id`` and ``text``. Adds ``n_words``, ``n_hit`` (words
    inside any occurrence), ``item_ids`` (distinct, ascending) and ``spans``
    (merged places in characters, end exclusive). A null or wordless document
    or item has no words and no hits; items without an id count as hits but are
    not listed. A benchmark beyond ``block_bytes`` is searched block by block,
    and spans of different blocks then stay separate.
    """
    blocks = list(_blocks(items, window, block_bytes))
    shape = "n_words bigint, n_hit bigint, item_ids array<bigint>, spans array<struct<start:bigint,end:bigint>>"
    if len(blocks) == 1:
        return map_texts(docs, shape, lambda t, p=blocks[0]: _find(t, p.value), keep, text)
    columns = [F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(keep)]
    found = docs.select(*columns, F.col(f"`{text}`").alias("whole"))
    for k, block in enumerate(blocks):
        named = re.sub(r"(\w+) (bigint,|array<bigint>|array<struct)", rf"\1_{k} \2", shape)
        found = map_texts(found, named, lambda t, p=block: _find(t, p.value), found.columns, "whole").checkpoint()
    every = {c: F.concat(*(F.col(f"{c}_{k}") for k in range(len(blocks)))) for c in ("item_ids", "spans")}
    every["spans"] = F.array_sort(every["spans"])  # so that each adds only what lies beyond those before
    hits = F.aggregate(every["spans"], F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
                       lambda s, x: F.struct((s["n"] + F.when(x["end"] > s["end"], F.regexp_count(
                           F.substring(F.col("whole"), (F.greatest(x["start"], s["end"]) + 1).cast("int"),
                                       (x["end"] - F.greatest(x["start"], s["end"])).cast("int")),
                           F.lit(r"[0-9A-Za-z\x{80}-\x{10ffff}]+"))).otherwise(0)).alias("n"),
                           F.greatest(x["end"], s["end"]).alias("end")))["n"]
    return found.select(*(F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)), F.col("n_words_0").alias("n_words"),
                        hits.alias("n_hit"), F.array_sort(F.array_distinct(every["item_ids"])).alias("item_ids"),
                        every["spans"].alias("spans"))


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = 10,
                         keep: Sequence[str] = ("doc_id",), text: str = "text",
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document, with ``text`` cut free of test phrases.

    Removing a span joins its neighbours; texts are searched again until no
    phrase is left. Texts without a hit stay as they are, except that null
    becomes empty.
    """
    def clean(texts: list[str], phrases: Phrases) -> tuple[list[str]]:
        texts, open_ = list(texts), range(len(texts))
        while open_:
            spans = _find([texts[i] for i in open_], phrases)[3]
            open_ = [i for i, s in zip(open_, spans) if s]
            for i, cuts in zip(open_, filter(None, spans)):
                edges = [0, *chain.from_iterable((c["start"], c["end"]) for c in cuts), len(texts[i])]
                texts[i] = "".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
        return (texts,)

    columns = [*keep, *([text] if text not in keep else [])]
    for block in _blocks(items, window, block_bytes):
        docs = map_texts(docs, f"`{text}` string", lambda t, p=block: clean(t, p.value), columns, text)
        columns = docs.columns
    return docs
