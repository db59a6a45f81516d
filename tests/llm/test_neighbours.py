"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscan.llm import neighbours
from tests.llm.conftest import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, k, is_query):
    rows = sorted({(i, tuple(np.float32(x) for x in v)) for i, v in rows})
    ids, vectors = [i for i, _ in rows], np.array([v for _, v in rows], float)
    out = {}
    for i, query in zip(ids, vectors, strict=True):
        if is_query(i):
            scores = (vectors * query).sum(axis=1)
            out[i] = sorted((-s, j) for s, j in zip(scores, ids, strict=True) if j != i)[:k]
    return out


def found(spark, rows, k=20, **options):
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    out = {}
    for r in neighbours.nearest_neighbours(df, F.col("id") % 20 == 0, k, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("lengths", ["equal", "varied"])
def test_recall(spark, monkeypatch, lengths):
    """Clusters, some very dense, with vectors of equal or of varied length; searched in several parts and blocks."""
    monkeypatch.setattr(neighbours, "PART_ROWS", 3000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(0, 12, 6000)] + rng.normal(size=(6000, 24)) * rng.choice([0.01, 1.0], (6000, 1))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None] if lengths == "equal" else 3.0
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    got, want = found(spark, rows, patience=200), brute_force(rows, 20, lambda i: i % 20 == 0)
    assert got.keys() == want.keys()
    hits = [len({i for _, i in got[q]} & {i for _, i in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9


def test_copies_and_ties_are_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(i, rng.integers(-2, 3, 2).astype(float).tolist()) for i in range(60, 200)]
    rows = [r for r in rows if any(r[1])]
    assert found(spark, rows + rows[:7], k=5) == brute_force(rows, 5, lambda i: i % 20 == 0)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(0, None), (20, []), (40, [nan, 1.0]), (60, [inf, 1.0]), (80, [None, 1.0]), (100, [0.0, 0.0]), (None, [9.0, 9.0]), (120, [1.0])]
    fine = [(140, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])]
    assert found(spark, odd + fine) == {140: [(-0.5, 1), (0.0, 2)]}
    assert found(spark, odd[:6]) == {}
    assert found(spark, []) == {}
    assert found(spark, fine[:1]) == {}
