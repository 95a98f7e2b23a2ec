"""Byte-level BPE encoding and decoding with segment trees over adjacent pairs.

Text is cut into pieces the way byte-level tokenizers do. Each distinct piece
gets a segment tree whose leaves hold the merge rank of every adjacent pair and
whose root names the leftmost pair of lowest rank. Merging it changes three
leaves, so a merge costs a logarithmic number of updates, even in a piece of
many thousand letters. The trees of a whole batch of pieces advance together
as rows of one array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from hackline.llm.text import map_texts
from hackline.llm.vocabulary import NONE, ChunkTable, Vocabulary, default_path

#: Tree leaves that a worker holds at once.
LEAVES = 1 << 18
#: Text encoded at once, in bytes: every piece of it is a string of its own for a while.
PIECE_BYTES = 1 << 20


class Encoder:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.spelling = np.array(self.vocabulary.spelling, object)
        special = {token: np.int32(i).tobytes() for token, i in self.vocabulary.special.items()}
        self.known = ChunkTable(self.vocabulary, self._encoded, b"".join, special)

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of at most ``width`` bytes, a power of two: all in a row, and counts."""
        known = self.vocabulary
        rows = np.arange(len(pieces))
        size = np.array([len(p) for p in pieces], np.int64)
        ids = np.full((len(pieces), width + 1), -1, np.int64)  # the last column is the end of every piece
        inside = np.arange(width + 1) < size[:, None]
        ids[inside] = known.letter[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.minimum(np.arange(width + 1) + 1, width) + np.zeros((len(pieces), 1), np.int64)
        before = np.arange(width + 1) - 1 + np.zeros((len(pieces), 1), np.int64)
        tree = np.full((len(pieces), 2 * width), NONE, np.int64)
        rank = known.ranks(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(rank == NONE, NONE, rank * width + np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        while len(rows := rows[tree[rows, 1] != NONE]):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            ids[rows, at], ids[rows, gone] = known.merged[rank], -1
            after[rows, at] = following = after[rows, gone]
            before[rows, following] = at
            ahead = before[rows, at]
            first = np.maximum(ahead, 0)
            row = np.concatenate([rows] * 3)
            leaf = np.concatenate([gone, at, first])
            left = np.concatenate([np.full(len(rows), -1), ids[rows, at], ids[rows, first]])
            right = np.concatenate([gone, following, np.where(ahead < 0, following, at)])
            new = known.ranks(left, ids[row, right])
            node = leaf + width
            tree[row, node] = np.where(new == NONE, NONE, new * width + leaf)
            while (node := node // 2)[0]:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        return ids[ids >= 0], (ids >= 0).sum(1)

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as 4-byte numbers; pieces of similar length are merged together."""
        raw = [p.encode() for p in pieces]
        found = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for k, piece in enumerate(raw):
            by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(k)
        for width, which in by_width.items():
            step = max(1, LEAVES // width)
            for start in range(0, len(which), step):
                part = which[start:start + step]
                ids, size = self._merge([raw[k] for k in part], width)
                spelled = ids.astype(np.int32).tobytes()
                ends = [0, *(np.cumsum(size) * 4).tolist()]
                for k, a, b in zip(part, ends, ends[1:]):
                    found[k] = spelled[a:b]
        return found

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of whole texts; the strings of special tokens become those tokens."""
        found = [b"".join(map(self.known.__getitem__, chunks)) for chunks in self.known.cut(texts)]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Texts of token ids; broken UTF-8 becomes replacement characters."""
        spelled = self.spelling[ids.flatten().to_numpy()].tolist()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).tolist()
        return [b"".join(spelled[a:b]).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]

    def round_trip(self, texts: list[str]) -> tuple[pa.ListArray, list[str]]:
        """Token ids of whole texts, and the texts decoded from those ids."""
        ids = self.encode(texts)
        return ids, self.decode(ids)


@lru_cache(maxsize=1)
def encoder(path: str | None = None) -> Encoder:
    """The encoder for the vocabulary at ``path``, built once per Python process."""
    return Encoder(default_path(path))


def encode(docs: DataFrame, path: str | None = None, keep: Sequence[str] = ("doc_id",),
           text: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of every whole text; empty and null texts have none.

    ``path`` names a tokenizer file that every machine has, by default
    ``byte_bpe_50k.json`` in the folder of the environment variable TOKENIZER_DIR.
    """
    return map_texts(docs, "ids array<int>", lambda t: (encoder(path).encode(t),), keep, text, PIECE_BYTES)


def encode_and_decode(docs: DataFrame, path: str | None = None, keep: Sequence[str] = ("doc_id",),
                      text: str = "text") -> DataFrame:
    """Adds ``ids`` as ``encode`` does, and ``decoded``, the text that the ids stand for, in one pass."""
    return map_texts(docs, "ids array<int>, decoded string", lambda t: encoder(path).round_trip(t), keep, text, PIECE_BYTES)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``decoded``, the text of the column ``ids``; null ids give an empty text."""
    source = encoded.drop("decoded")
    at = source.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(encoder(path).decode(batch.column(at)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return source.mapInArrow(run, StructType([*source.schema, StructField("decoded", StringType())]))
