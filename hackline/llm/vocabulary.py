"""A byte-level BPE vocabulary, and a bounded memory for what becomes of the words of texts.

Byte-level BPE cuts a text into pieces and merges each piece by itself. A chunk is
a run of pieces between white space. Most chunks of a corpus are frequent words, so
operators work out each distinct chunk once and look it up from then on.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import regex

#: Runs of other than white space with the space before them, and white space. No piece reaches out of one.
CHUNKS = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
#: How byte-level BPE cuts text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The rank of a pair that does not merge.
NONE = np.iinfo(np.int64).max
#: About how much memory remembered chunks may take in a worker, and what one takes besides its letters.
REMEMBERED_BYTES = 96 << 20
CHUNK_OVERHEAD = 250


class Vocabulary:
    """Tokens, merge ranks and special tokens read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocab = data["model"]["vocab"]
        # Printable bytes stand for themselves; the rest take the characters from 256 on.
        plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        #: Bytes of each token, and the token of each single byte.
        self.spelling = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.letter = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.letter[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        left, right = (np.array([vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        pairs = left * len(self.spelling) + right
        self._rank = np.argsort(pairs)
        self._pairs = np.append(pairs[self._rank], NONE)
        #: The token that the merge of each rank makes.
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; ``NONE`` where it has none or an id is missing (-1)."""
        pair = np.where((left < 0) | (right < 0), -1, left * len(self.spelling) + right)
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._rank[np.minimum(at, len(self._rank) - 1)], NONE)

    def chunks(self, text: str) -> list[str]:
        """The chunks of a text; the strings of special tokens are chunks of their own."""
        found, at = [], 0
        for mark in self._special.finditer(text):
            found += [*CHUNKS.findall(text[at:mark.start()]), mark[0]]
            at = mark.end()
        return found + CHUNKS.findall(text[at:] if at else text)


class ChunkTable(dict):
    """What becomes of each distinct chunk of text.

    ``work`` gives a result for each of a list of pieces and ``combine`` that of a
    chunk from those of its pieces. ``special`` has the results of special tokens.
    The table starts afresh once it holds about ``limit`` bytes.
    """

    def __init__(self, vocabulary: Vocabulary, work: Callable[[list[str]], Iterable], combine: Callable[[Iterable], object],
                 special: dict, limit: int = REMEMBERED_BYTES):
        super().__init__(special)
        self.vocabulary, self.work, self.combine = vocabulary, work, combine
        self.special, self.limit, self.held = special, limit, 0

    def cut(self, texts: list[str]) -> list[list[str]]:
        """The chunks of each text. Until the next call the table knows them all."""
        chunks = [self.vocabulary.chunks(t) for t in texts]
        if self.held > self.limit:
            self.clear()
            self.update(self.special)
            self.held = 0
        new = [*set().union(*chunks).difference(self)]
        pieces = [PIECES.findall(c) for c in new]
        distinct = [*set().union(*pieces)]
        result = dict(zip(distinct, self.work(distinct)))
        self.update((c, result[p[0]] if len(p) == 1 else self.combine([result[k] for k in p])) for c, p in zip(new, pieces))
        self.held += sum(map(len, new)) * 5 + len(new) * CHUNK_OVERHEAD
        return chunks


def default_path(path: str | None) -> str:
    """``path``, or ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
