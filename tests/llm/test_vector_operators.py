"""Hard negatives and whitening against brute force over small made-up vectors."""

import numpy as np
import pytest

from hackline.llm import hard_negatives, whitening
from pyspark.sql import functions as F

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def _vectors(spark, n=400, width=6, seed=1):
    """Clustered vectors of very different lengths, with ties, repeated vectors and unusable rows."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((5, width))
    rows = [(k, (centres[k % 5] + 0.3 * random.standard_normal(width)) * float(random.choice([0.05, 1, 1.1, 20])), int(k % 3))
            for k in range(n)]
    rows += [(n + k, rows[k][1], rows[(k * 7) % n][2]) for k in range(min(60, n))] + [(n + 100, np.zeros(width), 1)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * width, 0), (1000, [1.0] * width, None),
           (903, [], 1), (904, [float("inf")] * width, 2), (None, [1.0] * width, 1), (1100, [1.0, 2.0], 1)]
    table = [(i, [float(c) for c in v], label, "x") for i, v, label in rows] + [(i, v, label, None) for i, v, label in odd]
    return rows, spark.createDataFrame(table, SCHEMA).repartition(5)


def _whole(rows, scale):
    return np.floor(scale * np.array([v for _, v, _ in rows]).astype(np.float32).astype(float)).astype(np.int64)


@pytest.mark.parametrize("block, stripe", [(16_384, 2_048), (3, 50)])
def test_hard_negatives_equal_full_comparison(spark, monkeypatch, block, stripe):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "STRIPE_ROWS", stripe)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 16)
    rows, frame = _vectors(spark)
    found = hard_negatives.hard_negatives(frame, F.col("id") % 50 == 0).collect()
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), _whole(rows, 256)
    want = []
    for k in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[k]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[k] and p != k][:5]:
            fits = [q for q in order if labels[q] != labels[k] and 30 * scores[p] <= 100 * scores[q] <= 90 * scores[p]]
            want += [(ids[k], ids[p], rank, ids[q], scores[p], scores[q]) for rank, q in enumerate(fits[:10], 1)]
    assert len(want) > 200
    assert sorted(tuple(r) for r in found) == sorted(want)


def test_no_negatives_without_anchors_or_rows(spark):
    _, frame = _vectors(spark, 80)
    assert hard_negatives.hard_negatives(frame, F.col("id") < 0).count() == 0
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("id") == 0).count() == 0


def test_candidates_leave_out_most_rows_but_no_partner():
    random = np.random.default_rng(5)
    rows = np.floor(256 * random.standard_normal((4000, 8)) * np.array([6, 3, 1, 1, 1, 1, 1, 1])).astype(np.int64)
    lengths = np.linalg.norm(rows, axis=1)
    order = np.argsort(-lengths)
    order = order[np.searchsorted(-lengths[order], -1500):][:4000]
    order = order[lengths[order] >= hard_negatives.SIMILAR_LENGTH * lengths[order[0]]]  # as the buckets are cut
    bucket = hard_negatives._Bucket(order, order, rows[order], lengths[order])
    compared = 0
    for anchor in rows[:50]:
        length = np.linalg.norm(anchor)
        focus = np.argsort(-np.abs(anchor))[:hard_negatives.FOCUS]
        scores = rows[order] @ anchor
        least = np.sort(scores)[-10]
        found = bucket.candidates(anchor / length, focus, length, least)
        assert {*np.flatnonzero(scores >= least)} <= {*found}
        compared += len(found)
    assert compared < 0.5 * 50 * len(order)


@pytest.mark.parametrize("matrix", [
    np.eye(6) * 3, np.diag([5.0, 5, 5, 1, 1, 0]), np.ones((4, 4)), np.zeros((3, 3)), np.diag([1, 1 + 1e-13, 1 - 1e-9]), np.array([[2.0]]),
    np.cov(np.random.default_rng(2).standard_normal((12, 30)))], ids=["equal", "groups", "rank one", "zero", "close", "single", "plain"])
def test_eigenvectors_come_in_order_and_at_right_angles(matrix):
    values, axes = whitening.leading_eigenvectors(matrix, 10)
    true = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, [v for v in true if v > 1e-12][:10], rtol=1e-10)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-10)


def test_whitened_vectors_equal_direct_computation(spark):
    rows, frame = _vectors(spark)
    model = whitening.fit(frame, components=4)
    found = whitening.whiten(frame, model, ("vec_id", "rank", "label")).orderBy("vec_id", "component").toPandas()
    rows = sorted([(-1, [1.0] * 6, 1), *rows, (1000, [1.0] * 6, None)], key=lambda r: r[0])  # no id or label is needed
    x = _whole(rows, 64) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert found["vec_id"].fillna(-1).tolist() == [r[0] for r in rows for _ in range(4)] and {*found["n"]} == {n}
    assert (found["deviation"].to_numpy().reshape(-1, 4)[:, 0] == ((n * x - total) ** 2).sum(1)).all()
    white = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 4)), np.abs(white), atol=1e-8)
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    assert 0 <= found["identity_error"].max() < 1e-9


def test_nothing_to_whiten(spark):
    _, frame = _vectors(spark, 10)
    assert whitening.whiten(frame, whitening.fit(frame.limit(0))).count() == 0
    same = spark.createDataFrame([(k, [1.0, 2.0], 0, "") for k in range(5)], SCHEMA)
    assert whitening.whiten(same, whitening.fit(same)).count() == 0


def test_a_huge_entry_leaves_no_wrong_deviation(spark):
    frame = spark.createDataFrame([(1, [1e30, 0.0], 0, ""), (2, [0.0, 1.0], 0, ""), (3, [0.5, 2.0], 0, "")], SCHEMA)
    found = whitening.whiten(frame, whitening.fit(frame)).collect()
    assert {r["deviation"] for r in found if r["vec_id"] == 1} == {None}
