"""Log-bilinear language model trained with noise-contrastive estimation.

The model predicts each token from the few before it: their vectors add up to a
prediction, whose product with an outcome's vector is that outcome's score. A
token is chosen in two steps, first the class of its last letters, then a word
of that class, so a probability needs a sum over few outcomes only. The number of
words with vectors grows with the square root of the vocabulary; the rarer words
of a class share one vector, and then get their shares of its count. Training
tells real tokens from noise drawn by frequency, which needs no sums. Every task
trains on its own documents from the same start, and each word's vectors are
averaged over the tasks that met it, so all training documents take part.

Word counts come from all training documents too. Documents are scored in blocks
of bounded size, each together with the counts of just the words it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from hackline.llm.text import pieces
from hackline.session import fresh_dir

#: Text that is scored together, in bytes.
BLOCK_BYTES = 8 << 20
#: Text that a task learns from at a time, in bytes.
LEARN_BYTES = 2 << 20
#: Words with vectors of their own, for each square root of the number of distinct words.
GROWTH = 8
#: Length of vectors, and tokens looked back at.
WIDTH, CONTEXT = 16, 2
#: Tokens in a batch, noise samples for each batch, and the step size of the updates.
BATCH, NOISE, RATE = 2048, 64, 0.1
#: Closes every text. No word equals it, since words hold no white space.
END = b"\n"


class Words:
    """The tokens of some texts: distinct ones, and each token as an index into them.

    Words stand between ASCII white space, with A-Z in lower case; null is empty.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        flat = parts.flatten()
        word = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], np.cumsum(word)])
        ends = before[np.cumsum(parts.value_lengths().to_numpy(), dtype=np.int64)]
        coded = flat.filter(pa.array(word)).dictionary_encode()
        self.sizes = np.diff(ends, prepend=0) + 1
        self.distinct = pa.concat_arrays([coded.dictionary.cast(pa.large_binary()), pa.array([END], pa.large_binary())])
        self.edges = np.frombuffer(self.distinct.buffers()[1], np.int64)[:len(self.distinct) + 1]
        self.index = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(self.distinct) - 1)

    @cached_property
    def keys(self) -> np.ndarray:
        """Each distinct word as a 64-bit hash."""
        letters, edges = self.distinct.buffers()[2].to_pybytes(), self.edges.tolist()
        hashed = (xxh64_intdigest(letters[a:b]) for a, b in zip(edges, edges[1:]))
        return np.fromiter(hashed, np.uint64, len(self.distinct)).view(np.int64)

    @cached_property
    def endings(self) -> np.ndarray:
        """A number for the last two bytes of each distinct word; classes are made of these."""
        letters = np.frombuffer(self.distinct.buffers()[2], np.uint8).astype(np.int32)
        return letters[self.edges[1:] - 1] + 251 * letters[np.maximum(self.edges[1:] - 2, self.edges[:-1])]

    def contexts(self, outcomes: np.ndarray) -> np.ndarray:
        """The outcomes before each token, nearest first; before a text stand ends."""
        start = np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        place = np.arange(len(outcomes))[:, None] - np.arange(1, CONTEXT + 1)
        return np.where(place >= start[:, None], outcomes[np.maximum(place, 0)], outcomes[-1])


class Outcomes:
    """Classes of words by their last letters, then the members of each class.

    The first member of a class stands for its rare words, the others are ``words``.
    ``totals`` and ``distinct`` say how many tokens and different words each class has.
    """

    def __init__(self, words: np.ndarray, endings: np.ndarray, counts: np.ndarray, totals: np.ndarray, distinct: np.ndarray):
        self.classes = n = len(totals)
        owner = endings % n
        order = np.argsort(owner, kind="stable")
        own = np.bincount(owner, minlength=n)
        self.start = n + np.concatenate([[0], np.cumsum(own + 1)])
        place = np.empty(len(words), np.int64)
        place[order] = n + np.arange(len(words)) + owner[order] + 1
        self.owner = np.concatenate([np.arange(n), np.repeat(np.arange(n), own + 1)])
        rare = self.start[:-1]
        self.counts, self.words = np.zeros((2, len(self.owner)), np.int64)
        self.counts[:n], self.counts[place] = totals, counts
        self.counts[rare] = totals - np.bincount(owner, counts, n).astype(np.int64)
        self.words[rare] = distinct - own
        self.share = self.counts + 1.0
        for low, high in [(0, n), *zip(self.start, self.start[1:])]:
            self.share[low:high] /= self.share[low:high].sum()
        by_key = np.argsort(words)
        self.keys, self.places = words[by_key], place[by_key]

    def of(self, found: Words) -> np.ndarray:
        """The outcome of each token."""
        outcome = self.start[found.endings % self.classes]
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, found.keys), len(self.keys) - 1)
            outcome = np.where(self.keys[at] == found.keys, self.places[at], outcome)
        return outcome.astype(np.int32)[found.index]

    def choices(self, targets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Batches of tokens that choose from the same outcomes: first a class, then a member of it.

        Each has the range of outcomes, the tokens, and the outcome of each as a place in the range.
        """
        owner = self.owner[targets]
        order = np.argsort(owner, kind="stable")
        edges = np.searchsorted(owner[order], np.arange(self.classes + 1))
        members = [(self.start[k], self.start[k + 1], order[edges[k]:edges[k + 1]], targets) for k in range(self.classes)]
        for low, high, tokens, chosen in [(0, self.classes, np.arange(len(targets)), owner), *members]:
            for at in range(0, len(tokens) if high - low > 1 else 0, BATCH):
                yield low, high, tokens[at:at + BATCH], chosen[tokens[at:at + BATCH]] - low


class LogBilinear:
    """A vector of each outcome for each position in a context, then one for the outcome itself.

    The first number of an outcome's own vector is its bias; predictions hold a one there.
    """

    def __init__(self, outcomes: Outcomes):
        self.outcomes, self.size = outcomes, len(outcomes.share)
        self.vectors = np.random.default_rng(0).normal(0, 0.1, ((CONTEXT + 1) * self.size, WIDTH)).astype(np.float32)
        self.vectors[-self.size:, 0] = np.log(outcomes.share)
        self.squares = np.zeros_like(self.vectors)

    def _predict(self, rows: np.ndarray) -> np.ndarray:
        ahead = sum(self.vectors.take(row, 0) for row in rows)
        ahead[:, 0] = 1
        return ahead

    def _rows(self, contexts: np.ndarray) -> np.ndarray:
        """Where the vectors of the contexts stand, by position."""
        return np.ascontiguousarray(contexts.T) + np.arange(CONTEXT)[:, None] * self.size

    def _move(self, rows: np.ndarray, steps: np.ndarray) -> None:
        """Add steps to vectors, made smaller by the steps these took before."""
        order = np.argsort(rows.astype(np.min_scalar_type(len(self.vectors))), kind="stable")
        rows = rows.take(order)
        new = np.diff(rows, prepend=-1) > 0
        moved = rows[new]
        place = (np.cumsum(new)[:, None] - 1) * WIDTH + np.arange(WIDTH)
        step = np.bincount(place.ravel(), steps.take(order, 0).ravel(), len(moved) * WIDTH).astype(np.float32).reshape(-1, WIDTH)
        square = self.squares.take(moved, 0) + step * step
        self.squares[moved] = square
        self.vectors[moved] = self.vectors.take(moved, 0) + RATE * step / (np.sqrt(square) + np.float32(1e-6))

    def train(self, contexts: np.ndarray, targets: np.ndarray, random: np.random.Generator) -> None:
        """One pass over the tokens, in random order."""
        order = random.permutation(len(targets))
        rows, targets = self._rows(contexts[order]), targets[order]
        batches = [*self.outcomes.choices(targets)]
        offsets = np.log(NOISE * self.outcomes.share).astype(np.float32)
        sums = np.cumsum(self.outcomes.share)
        for k in random.permutation(len(batches)):
            low, high, tokens, real = batches[k]
            first = (len(self.vectors) - self.size) + low
            own, offset = self.vectors[first:first + high - low], offsets[low:high]
            draws = sums[high - 1] - random.random(NOISE)
            noise = np.clip(np.searchsorted(sums[low:high], draws), 0, high - low - 1)
            before = rows.take(tokens, 1)
            ahead, of_real, of_noise = self._predict(before), own.take(real, 0), own.take(noise, 0)
            miss = 1 / (1 + np.exp(np.einsum("ij,ij->i", ahead, of_real) - offset.take(real)))
            fooled = ahead @ -of_noise.T
            fooled += offset.take(noise)
            np.exp(fooled, out=fooled)
            fooled += 1
            np.divide(-1, fooled, out=fooled)
            back = miss[:, None] * of_real + fooled @ of_noise
            back[:, 0] = 0
            self._move(first + np.concatenate([real, noise]), np.concatenate([miss[:, None] * ahead, fooled.T @ ahead]))
            for row in before:
                self._move(row, back)

    def log_probabilities(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's probability among all outcomes."""
        found, rows, own = np.zeros(len(targets)), self._rows(contexts), self.vectors[-self.size:]
        for low, high, tokens, real in self.outcomes.choices(targets):
            scores = self._predict(rows.take(tokens, 1)) @ own[low:high].T
            found[tokens] += scores[np.arange(len(real)), real]
            found[tokens] -= np.log(np.exp(scores, out=scores).sum(1))
        return found


def _save(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, so that it is computed once."""
    path = fresh_dir(df.sparkSession, "language-model")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count(table: pa.Table) -> pa.Table:
    """Every distinct word of a block, and how often its training documents have it."""
    found = Words(table["text"])
    weights = np.repeat(table["trained"].to_numpy().astype(float), found.sizes)
    n = len(found.distinct)
    return pa.table({
        "block": pa.array(np.full(n, table["block"][0].as_py()), pa.int64()), "word": found.keys,
        "ending": found.endings,
        "n": np.bincount(found.index, weights, n).astype(np.int64)})


def _train(docs: DataFrame, outcomes: Outcomes) -> np.ndarray:
    """The vectors that tasks reach on their documents, averaged by how often each task met the outcome."""
    numbers = [f"v{k}" for k in range(WIDTH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, random = LogBilinear(outcomes), np.random.default_rng(1)
        met = np.zeros(len(outcomes.share), np.int64)
        for batch in batches:
            for start, stop in pieces(batch.column(0), LEARN_BYTES):
                found = Words(batch.column(0).slice(start, stop - start))
                targets = outcomes.of(found)
                model.train(found.contexts(targets), targets, random)
                met += np.bincount(targets, minlength=len(met))
        met[:outcomes.classes] = np.bincount(outcomes.owner, met, outcomes.classes)
        rows = np.flatnonzero(np.tile(met, CONTEXT + 1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(met[rows % len(met)]), *map(pa.array, model.vectors[rows].T.copy())],
                                         names=["row", "n", *numbers])

    found = (docs.select("text").mapInArrow(run, "row bigint, n bigint, " + ", ".join(f"{v} float" for v in numbers))
             .groupBy("row").agg(*(F.try_divide(F.sum(F.col(v) * F.col("n")), F.sum("n")).alias(v) for v in numbers)).toArrow())
    vectors = LogBilinear(outcomes).vectors
    vectors[found["row"].to_numpy()] = np.column_stack([found[v].to_numpy() for v in numbers])
    return vectors


def score_documents(docs: DataFrame, trained: Column, key: str = "doc_id", text: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores every document, learning from those where ``trained`` is true.

    Returns ``key``, ``trained``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training documents have), ``train_tokens`` (tokens of those documents),
    ``base_score`` (a smoothed word count model) and ``score`` (this model),
    both as log10 probabilities of the text. Null texts count as empty. With nothing to learn from,
    the model keeps its random start.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    docs = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"),
                       F.coalesce(trained, F.lit(False)).alias("trained"))
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(1 + total // block_bytes)))
    counted = _save(blocks.groupBy("block").applyInArrow(_count, "block bigint, word bigint, ending int, n bigint"))
    totals = _save(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("total")).where("total > 0"))
    n_words, n_train = totals.agg(F.count(F.lit(1)), F.coalesce(F.sum("total"), F.lit(0))).first()
    size = int(GROWTH * n_words ** 0.5)
    top = totals.orderBy(F.desc("total"), "word").limit(size).toArrow()
    of_class = np.zeros((2, 1 + int(size ** 0.5)), np.int64)
    for r in (totals.groupBy((F.col("ending") % of_class.shape[1]).alias("class"))
              .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("words")).collect()):
        of_class[:, r["class"]] = r["total"], r["words"]
    outcomes = Outcomes(*(top[c].to_numpy() for c in ("word", "ending", "total")), *of_class)
    vectors = _train(docs.where("trained"), outcomes)

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return shape.empty_table()
        found = Words(table["text"])
        own = np.repeat(table["trained"].to_numpy().astype(float), found.sizes)
        total = np.bincount(found.index, own, len(found.distinct))
        # Words of other blocks too come with their counts over all.
        keys = found.keys
        order = np.argsort(keys)
        total[order[np.searchsorted(keys, known["word"].to_numpy(), sorter=order)]] = known["total"].to_numpy()
        targets = outcomes.of(found)
        model = LogBilinear(outcomes)
        model.vectors = vectors
        spelled = np.log10(total + 1)[found.index]
        chance = model.log_probabilities(found.contexts(targets), targets) / np.log(10)
        rare = targets == outcomes.start[outcomes.owner[targets]]
        chance += np.where(rare, spelled - np.log10(outcomes.counts + outcomes.words + 1)[targets], 0)
        start = np.cumsum(found.sizes) - found.sizes
        base = np.add.reduceat(spelled, start) - found.sizes * np.log10(n_train + n_words + 1)
        return pa.table([table["id"], table["trained"], pa.array(found.sizes),
                         pa.array(np.add.reduceat((total > 0)[found.index], start, dtype=np.int64)),
                         pa.array(np.full(len(start), n_train)), pa.array(base),
                         pa.array(np.add.reduceat(chance, start))], names=shape.names)

    schema = StructType([docs.schema["id"], docs.schema["trained"], *StructType.fromDDL(
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")])
    shape = to_arrow_schema(schema)
    elsewhere = (counted.join(totals, "word").where("total != n").select("block", "word", "total"))
    return (blocks.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(score, schema)
            .withColumnRenamed("id", key))
