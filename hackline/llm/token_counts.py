"""Token counts of whole texts, by merging many pieces at the same time.

The distinct pieces of a batch of texts lie one after another in one array of
symbols. In each step every piece merges all occurrences of its own pair of lowest
rank, so the number of steps follows the longest chain of merges and not the
number of pieces. A piece without a pair left is done, and the symbols that it
has then are its tokens. The tokens themselves are not kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackline.llm.text import map_texts
from hackline.llm.vocabulary import NONE, ChunkTable, Vocabulary, default_path

#: Symbols that a worker merges at once, and text cut into pieces at once, in bytes.
SYMBOLS = 1 << 20
PIECE_BYTES = 1 << 20


class TokenCounter:
    """Counts the tokens of texts with one vocabulary."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.known = ChunkTable(self.vocabulary, self._counted, sum, dict.fromkeys(self.vocabulary.special, 1))

    def _ranks(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the symbols ``at`` with the next of their piece."""
        after = np.minimum(at + 1, len(ids) - 1)
        same = (owner[at] == owner[after]) & (after > at)
        return self.vocabulary.ranks(ids[at], np.where(same, ids[after], -1))

    def _merge(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols each piece has once no pair of it merges."""
        count = np.array([len(p) for p in pieces], np.int64)
        ids = self.vocabulary.letter[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), count)
        rank = self._ranks(ids, owner, np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            if (done := lowest == NONE).any():
                ids, owner, rank, lowest = (a[~done] for a in (ids, owner, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            # In a run of equal symbols the pairs overlap, and every other one merges.
            fresh = np.diff(at, prepend=-2) > 1
            at = at[(at - at[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
            ids[at] = self.vocabulary.merged[rank[at]]
            count -= np.bincount(owner[at], minlength=len(pieces))
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, owner, rank = ids[stay], owner[stay], rank[stay]
            at = at - np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self._ranks(ids, owner, changed)
        return count

    def _counted(self, pieces: list[str]) -> list[int]:
        raw = [p.encode() for p in pieces]
        part = np.cumsum([len(p) for p in raw], dtype=np.int64) // SYMBOLS
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(raw)]
        return [n for a, b in zip(edges, edges[1:]) for n in self._merge(raw[a:b]).tolist()]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; the strings of special tokens count as one."""
        return [sum(map(self.known.__getitem__, chunks)) for chunks in self.known.cut(texts)]


@lru_cache(maxsize=1)
def counter(path: str | None = None) -> TokenCounter:
    """The counter for the vocabulary at ``path``, built once per Python process."""
    return TokenCounter(default_path(path))


def count_tokens(docs: DataFrame, path: str | None = None, keep: Sequence[str] = ("doc_id",),
                 text: str = "text") -> DataFrame:
    """Adds ``n_bytes``, the length of every whole text in UTF-8, and ``n_tokens``.

    Both are 0 for empty and null texts. Every row counts by itself, repeated ones too.
    ``path`` names a byte-level BPE tokenizer file that every machine has, by default
    ``byte_bpe_50k.json`` in the folder of the environment variable TOKENIZER_DIR. Its
    merges must be in the order in which they were learnt, as tokenizers store them.
    """
    def measure(texts: list[str]) -> tuple[list[int], list[int]]:
        return [len(t.encode()) for t in texts], counter(path).count(texts)

    return map_texts(docs, "n_bytes bigint, n_tokens bigint", measure, keep, text, PIECE_BYTES)


def over_limit(counted: DataFrame, limit: int) -> DataFrame:
    """Adds ``over_limit``: whether a text has more than ``limit`` tokens."""
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
