"""Operators that relate rows to each other, against brute force over small tables."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from hackline.llm import embedding_dedup, neural_lm, sharding, simhash, url_filter
from hackline.llm.components import component_labels, local_components
from pyspark.sql import functions as F


def _reach(n, linked):
    """The smallest index that each of n items reaches by links."""
    label = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3), (101, 100)]
    found = {r["node"]: r["component"] for r in component_labels(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 120)}
    assert component_labels(spark.createDataFrame([], "a int, b int")).count() == 0


def test_gray_index_finds_all_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_SIZE", 8)
    random = np.random.default_rng(3)
    seeds = random.integers(0, 1 << 63, 12)
    prints = {0, -1, *(int(s) for s in seeds)}
    prints |= {int(s) ^ sum(1 << int(b) for b in random.choice(62, 2, replace=False)) for s in seeds for _ in range(12)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "simhash bigint")
    found = {r["node"]: r["component"] for r in component_labels(simhash.near_links(frame)).collect()}
    label = _reach(len(prints), lambda i, j: ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 3)
    assert [found.get(p, p) for p in prints] == [prints[k] for k in label]


def test_fingerprints_and_classes_of_odd_texts(spark):
    texts = [(3, "a B c d"), (1, "A b C D"), (2, "one word"), (5, None), (4, " "), (None, "a b c d"), (3, "a B c d"), (None, "lone")]
    docs = spark.createDataFrame(texts, "doc_id int, text string").withColumn("simhash", F.lit("clash"))
    rows = simhash.near_duplicates(docs, keep=("doc_id", "text", "simhash")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = (r["text"] or "").lower().split()
        shingles = [" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r["simhash"] % (1 << 64) == want
        assert r["component_id"] == {"abcd": 1, "": 4, "oneword": 2, "lone": None}["".join(found)]
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "lone"), (1, "A b C D"), (2, "one word"), (4, " ")]
    assert kept[0]["simhash"] == "clash"


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 8)  # so that groups span several tiles
    random = np.random.default_rng(5)
    centres = random.normal(size=(4, 16))
    vectors = [centres[k % 4] + random.normal(scale=0.02 + 0.09 * (k % 3), size=16) for k in range(120)]
    rows = [(k, v.tolist(), k % 4 // 2) for k, v in enumerate(vectors)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, vectors[0].tolist(), None),
             (204, [None] * 16, 1), (None, vectors[0].tolist(), 0), (205, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows + rows[:1], "vec_id int, embedding array<double>, label int")
    found = embedding_dedup.near_duplicates(frame).collect()
    assert len(found) == len(rows) + 1
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = (units @ units.T >= 0.93) & np.equal.outer(*[np.arange(120) % 4 // 2] * 2)
    label = _reach(120, lambda i, j: linked[i, j])
    for r in found:
        k = r["vec_id"]
        assert (r["n_links"], r["component_id"]) == ((linked[k].sum() - 1, label[k]) if k is not None and k < 200 else (0, k))


def test_few_links_within_a_dense_group_are_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "WINDOW", 2)  # a small group is as dense for it as a large one for a wide window
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 50)
    random = np.random.default_rng(11)
    vectors = random.normal(size=64) + random.normal(scale=0.32, size=(600, 64))
    frame = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id int, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.93
    label = local_components(600, *np.nonzero(linked))
    assert 20 < (linked.sum(1) == 2).sum()
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicates(frame).collect()}
    assert found == {k: (linked[k].sum() - 1, label[k]) for k in range(600)}


def test_shards_fit_and_only_large_buckets_split(spark):
    rows = [(k, 10) for k in range(500)] + [(999, 100)] * 3 + [(None, None)]
    frame = spark.createDataFrame(rows, "doc_id int, n int").withColumn("shard", F.lit(0))
    found = sharding.assign_shards(frame, 200, size=F.col("n")).collect()
    assert len(found) == len(rows)
    bytes_ = Counter()
    for r in found:
        bytes_[r["shard"]] += r["n"] or 0
    assert max(bytes_.values()) <= 200
    assert len({r["shard"] for r in found if r["doc_id"] is None or r["doc_id"] < 500} & {r["shard"] for r in found if r["doc_id"] == 999}) == 0
    assert all(r["shard_bytes"] == bytes_[r["shard"]] for r in found)
    for shard in bytes_:  # the bucket that a shard was split from was too large
        assert len(shard) == 1 or sum(n for s, n in bytes_.items() if s.startswith(shard[:-1])) > 200
    assert {r["shard"] for r in sharding.assign_shards(frame, 10**9, size=F.col("n")).collect()} == {"b"}


def test_a_third_of_rows_with_one_key_and_a_giant_row_still_fit(spark):
    frame = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"),
                                     F.when(F.col("id") == 1, 5000).otherwise(10).alias("n"), F.lit("same").alias("text"))
    found = sharding.assign_shards(frame, 1000, size=F.col("n")).groupBy("shard").agg(
        F.sum("n").alias("bytes"), F.count("*").alias("rows"), F.max("shard_bytes").alias("said")).collect()
    assert sum(r["rows"] for r in found) == 3000 and all(r["bytes"] == r["said"] for r in found)
    assert all(r["bytes"] <= 1000 or r["rows"] == 1 for r in found)
    assert len(found) < 100
    assert sharding.assign_shards(frame.limit(0), 1000).count() == 0


def test_shard_loads_count_empty_shards_and_null_texts(spark):
    numbers = spark.range(4).select(F.col("id").cast("int").alias("shard"))
    rows = spark.createDataFrame([(0, "aé"), (0, None), (2, "x" * 9), (2, "")], "shard int, text string")
    found = {r["shard"]: tuple(r)[1:] for r in sharding.shard_loads(rows, numbers).collect()}
    assert found == {0: (2, 3, 1.0), 1: (0, 0, 0.0), 2: (2, 9, 3.0), 3: (0, 0, 0.0)}
    assert [tuple(r)[1:] for r in sharding.shard_loads(rows.limit(0), numbers.limit(1)).collect()] == [(0, 0, None)]


def test_url_cascade_is_exact_and_the_longest_rule_wins(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)  # many mistakes, so that several levels are needed
    urls = [f"https://{'spam-' if k % 3 == 0 else ''}h{k}.example.net/p" for k in range(300)]
    urls += ["http://A.example.ORG/es/1?x", "http://example.org/en/12", "http://badexample.org/es/", "example.org/es/", None, "http://x.com?q=/de/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = [f"Spam-h{k}.example.net" for k in range(0, 300, 3)] + ["unseen.example.net", None, "spam-h0.example.net", "example.org"]
    blocked = spark.createDataFrame([(host,) for host in listed], "host string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(frame, blocked).collect()}
    assert len(found) == len(urls) and url_filter.judge_urls(frame.limit(0), blocked).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(frame.limit(300), blocked.limit(0)).collect()} == {"allow"}
    assert all(found[k]["verdict"] == ("block" if k % 3 == 0 else "allow") for k in range(300))
    assert [found[k]["rule"] for k in range(300, 306)] == ["example.org/es/", "example.org/en/1", "org/", None, None, None]
    assert (found[300]["host"], found[300]["path"], found[303]["host"], found[305]["path"]) == ("a.example.org", "/es/1", "", "")


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_language_model_counts_and_held_out_gain(spark, block_bytes):
    random = np.random.default_rng(7)
    lines = ["red green blue " * int(random.integers(1, 9)) if k % 2 else "uno dos tres " * int(random.integers(1, 9)) for k in range(200)]
    rows = [(k, t) for k, t in enumerate(lines)] + [(500, None), (501, "ONLY here")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = neural_lm.score_documents(docs, F.col("doc_id") % 5 != 0, block_bytes=block_bytes).collect()
    tokens = {k: [*(t or "").lower().split(), "\n"] for k, t in rows}
    counts = Counter(w for k, ws in tokens.items() if k % 5 for w in ws)
    total, base, score = sum(counts.values()), 0.0, 0.0
    assert len(found) == len(rows)
    for r in found:
        ws = tokens[r["doc_id"]]
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r["base_score"] == pytest.approx(want)
        if not r["trained"]:
            base, score = base + want, score + r["score"]
    assert score > base


def test_language_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id int, text string")
    assert neural_lm.score_documents(docs.limit(0), F.lit(True)).count() == 0
    for r in neural_lm.score_documents(docs, F.lit(None).cast("boolean")).collect():  # nothing to learn from
        assert (r["n_known"], r["train_tokens"], r["base_score"]) == (0, 0, 0) and math.isfinite(r["score"])


def test_probabilities_of_all_outcomes_add_up_to_one():
    random = np.random.default_rng(3)
    words, endings, counts = np.arange(50) * 7, random.integers(0, 999, 50), random.integers(1, 90, 50)
    rare = random.integers(0, 30, 6)
    totals = np.bincount(endings % 6, counts, 6).astype(int) + rare
    outcomes = neural_lm.Outcomes(words, endings, counts, totals, np.bincount(endings % 6, minlength=6) + rare)
    model, members = neural_lm.LogBilinear(outcomes), np.arange(6, 62)
    assert outcomes.counts[6:].sum() == totals.sum() and len(outcomes.share) == 62
    contexts = random.choice(members, (5000, neural_lm.CONTEXT))
    model.train(contexts, contexts[:, 0], random)  # each word repeats the one before it
    for before in (7, 30, 61):
        chance = np.exp(model.log_probabilities(np.full((56, neural_lm.CONTEXT), before), members))
        assert chance.sum() == pytest.approx(1, abs=1e-5)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, small_root, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "documents.parquet")).withColumn("toxicity", F.lit("mine")).withColumn("ids", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_root).checkpoint()
        assert kept.columns == docs.columns and kept.where("toxicity = 'mine'").count() == kept.count() > 0.7 * docs.count(), name
        assert stage(spark, docs.limit(0), small_root).count() == 0
        docs = kept
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, small_root)
    assert coded.where("not intact").count() == 0
