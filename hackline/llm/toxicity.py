"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's windows?

One dictionary holds what ordinary text says often. The other holds the same
and what toxic text says more often than ordinary text does. Every window of a
text, a word or a stretch of a very long one, is compressed with both. Ordinary
words come out about equally long, toxic ones shorter with the toxic
dictionary. How many windows gain how much goes through thresholds whose
weights are fitted to labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import chain

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackline.llm.text import map_texts, words

#: Labelled texts of each class that a model is fitted to, at most.
SAMPLE_TEXTS = 4000
#: Frequent words in both dictionaries.
COMMON_WORDS = 20_000
#: A word is toxic if its share of toxic texts is this many standard errors above that of
#: ordinary ones, and if it follows so many different words there that copies cannot explain it.
STANDARD_ERRORS = 5.0
CONTEXTS = 5
WINDOW_BYTES = 64
#: Gains, as shares of a window's length, in steps of 1/STEPS; thresholds lie between the steps.
STEPS = 20
#: Windows a worker remembers before it starts afresh, and text cut into windows at once, in bytes.
REMEMBERED = 100_000
PIECE_BYTES = 1 << 20


def _windows(text: str) -> list[bytes]:
    found = words(text)
    if max(map(len, found), default=0) <= WINDOW_BYTES:
        return found
    return [w[k:k + WINDOW_BYTES] for w in found for k in range(0, len(w), WINDOW_BYTES)]


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary, the most frequent words last."""
    texts = {True: Counter(), False: Counter()}
    for kind, group in ((True, toxic), (False, ordinary)):
        for text in group:
            texts[kind].update(set(_windows(text)))
    n, m = max(1, len(toxic)), max(1, len(ordinary))

    def excess(word: bytes) -> float:
        a, b = texts[True][word], texts[False][word]
        share = (a + b) / (n + m)
        return (a / n - b / m) / max(1e-9, (share * (1 - share) * (1 / n + 1 / m)) ** 0.5)

    every = sorted((texts[True] + texts[False]).items(), key=lambda x: (x[1], x[0]))
    before = {w: set() for w, _ in every if texts[True][w] >= CONTEXTS and excess(w) >= STANDARD_ERRORS}
    for text in toxic:
        found = _windows(text)
        for previous, word in zip([b"", *found], found):
            if word in before:
                before[word].add(previous)
    telling = [w for w, contexts in before.items() if len(contexts) >= CONTEXTS]
    common = [w for w, _ in every if w not in {*telling}][-COMMON_WORDS:]
    shared = b" " + b" ".join(common) + b" "
    return shared, shared + b" ".join(telling) + b" "


class Model:
    """Two dictionaries and the weights of the thresholds on their difference."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        self.contents = _dictionaries(toxic, ordinary)
        self.known: dict[bytes, int] = {}
        ordinary = [*ordinary, ""]  # an empty text is not toxic
        texts = [*toxic, *ordinary]
        x = np.vstack([self._features(texts[k:k + 256]) for k in range(0, len(texts), 256)])
        y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
        self.centre, self.scale = x.mean(0), x.std(0) + 1e-3
        x = np.column_stack([(x - self.centre) / self.scale, np.ones(len(x))])
        self.weights = np.zeros(x.shape[1])
        ridge = np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (p - y) + ridge @ self.weights
            self.weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, slope)
        self.known = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def _gain(self, window: bytes) -> int:
        """Steps by which the toxic dictionary shortens a window more than the ordinary one."""
        if not hasattr(self, "compressors"):
            self.compressors = [zstandard.ZstdCompressor(
                level=5, write_content_size=False, write_checksum=False, write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(c, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                for c in self.contents]
        # A window is written several times, as zstandard leaves very short input uncompressed.
        ordinary, toxic = (len(c.compress((b" " + window) * 4 + b" ")) for c in self.compressors)
        return min(STEPS, max(0, STEPS * (ordinary - toxic) // len(window)))

    def _features(self, texts: list[str]) -> np.ndarray:
        found = [_windows(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for window in set().union(*found).difference(self.known):
            self.known[window] = self._gain(window)
        sizes = np.array([len(w) for w in found])
        gains = np.fromiter(map(self.known.__getitem__, chain.from_iterable(found)), np.int64, sizes.sum())
        row = np.repeat(np.arange(len(texts)), sizes) * (STEPS + 1)
        counts = np.bincount(row + gains, minlength=len(texts) * (STEPS + 1)).reshape(-1, STEPS + 1)
        over = counts[:, :0:-1].cumsum(1).astype(float)
        return np.hstack([np.log1p(over), np.sqrt(over / np.maximum(sizes, 1)[:, None])])

    def score(self, texts: list[str]) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        x = (self._features(texts) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Fit a model to at most ``sample_texts`` texts of each class.

    ``docs``: doc_id, text. ``labels``: doc_id, toxic (1 or 0; other rows are left
    out). The sample is drawn by a hash of the id, so it does not depend on order.
    """
    texts = []
    for kind in (1, 0):
        ids = (labels.where(F.col("toxic") == kind).select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts))
        rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").collect()
        texts.append([r["text"] or "" for r in rows])
    return Model(*texts)


def score_toxicity(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Adds ``toxicity``, from 0 to 1, to every document. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "toxicity double", lambda texts: (shared.value.score(texts),), keep, text, PIECE_BYTES)
