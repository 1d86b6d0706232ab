"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyedflow.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(vectors, query_id, k):
    scores = [(-float((np.float64(v) * np.float64(vectors[query_id])).sum()), i) for i, v in vectors.items() if i != query_id]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def search(spark, rows, k=20, every=20):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    index, centres = nearest.build_index(table)
    found = {}
    for r in nearest.search(index, centres, table.where(F.col("vec_id") % every == 0), k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("shift, dim", [(0.0, 64), (1.5, 64), (0.3, 200)])
def test_recall(spark, shift, dim):
    """Evenly spread vectors, crowded ones and lengths that aren't a multiple of a word."""
    rng = np.random.default_rng(3)
    vectors = dict(enumerate((rng.standard_normal((9000, dim)) + shift).astype(np.float32)))
    found = search(spark, [(i, v.tolist(), "x") for i, v in vectors.items()], every=200)
    assert len(found) == 45 and all(len(f) == 20 for f in found.values())
    hits = []
    for query_id, rows in found.items():
        scores = dict(brute_force(vectors, query_id, 20))
        hits += [i in scores for i, _ in rows]
        assert all(score == scores.get(i, score) for i, score in rows)
    assert np.mean(hits) >= 0.98


def test_odd_rows(spark):
    """Unusable vectors take no part; ties go to the smaller id; few candidates are all returned."""
    rows = [(0, [1.0, 0.0], "x"), (3, [1.0, 0.0], "x"), (2, [1.0, 0.0], "x"), (3, [1.0, 0.0], "x"), (5, [-1.0, 4.0], "x"), (20, [0.0, -2.0], "x"),
            (40, None, "x"), (41, [0.0, 0.0], "x"), (42, [None, 1.0], "x"), (43, [float("nan"), 1.0], "x"), (44, [float("inf"), 1.0], "x"),
            (45, [], "x"), (60, [1.0, 2.0, 3.0], "x"), (80, [1.0, 0.0, 0.0], "x"), (100, [7.0], "x"), (None, [1.0, 0.0], "x")]
    assert search(spark, rows) == {
        0: [(2, 1.0), (3, 1.0), (20, 0.0), (5, -1.0)], 20: [(0, 0.0), (2, 0.0), (3, 0.0), (5, -8.0)], 60: [(80, 1.0)], 80: [(60, 1.0)]}
    assert search(spark, rows, k=1)[0] == [(2, 1.0)]
    assert search(spark, []) == {}
    assert search(spark, [(i, [0.5, 0.5], "x") for i in range(50)])[20] == [(i, 0.5) for i in range(20)]


def test_few_vectors_are_summed_exactly(monkeypatch):
    """Crowded vectors all pass the estimates; ties and near ties still come out as by exact scores of all."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 64))
    vectors[1000:1040] = vectors[1000]
    vectors[1040:1080] = vectors[1000] * (1 + 1e-16 * rng.integers(0, 9, (40, 1)))
    codes = nearest.encode(vectors, np.zeros(64))
    block = nearest._Block(pa.table({
        "vec_id": np.arange(3000), "embedding": pa.array(list(vectors)), "code": [c.tobytes() for c in codes.pop("code")], **codes}), None)
    exact, summed = block._exact, []
    monkeypatch.setattr(block, "_exact", lambda rows, query: summed.append(len(rows)) or exact(rows, query))
    everything = np.full(3000, np.inf)
    for query in (vectors[1000], vectors[5], -vectors[7]):
        found, scores = block._rerank(query, np.arange(3000.0), everything, 20)
        expected = exact(np.arange(3000), query)
        best = np.lexsort([np.arange(3000), -expected])[:20]
        assert found.tolist() == best.tolist() and scores.tolist() == expected[best].tolist()
    assert max(summed) <= 100
