"""Whitening against a direct eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from shelfscan.llm import whitening
from shelfscan.llm.spectra import Spectrum
from tests.llm.conftest import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("block", [1, 7, 200])
@pytest.mark.parametrize("kind", ["plain", "offset", "flat", "copies", "equal variances"])
def test_spectrum_is_that_of_the_scatter(kind, block):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.1, 0.001]
    rows = {
        "plain": rows,
        "offset": np.floor(64 * rows) + 1_000_000,
        "flat": rows[:, :2] @ rng.normal(size=(2, 6)),
        "copies": np.repeat(rows[:3], 100, axis=0),
        "equal variances": np.tile(np.vstack([np.eye(6), -np.eye(6)]), (25, 1)),
    }[kind]
    halves = []
    for half in np.array_split(rows, 2):
        found = Spectrum.empty(6)
        for start in range(0, len(half), block):
            found.add_rows(half[start : start + block])
        halves.append(found)
    total = halves[0]
    total.add_spectrum(halves[1])
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert total.n == len(rows)
    np.testing.assert_allclose(total.vectors.T @ total.vectors, np.eye(6), atol=1e-12)
    np.testing.assert_allclose(total.vectors * total.values @ total.vectors.T, scatter, atol=1e-9 * np.abs(scatter).max())


def test_report_matches_the_covariance(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) / 8).astype(np.float32)
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (None, [0.5] * 5)]
    rows = [*enumerate(vectors.tolist()), (3, vectors[3].tolist()), *odd]
    with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()

    kept = np.vstack([vectors, vectors[3], np.full(5, 0.5, np.float32)]).astype(float)
    x = np.floor(64 * kept).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ directions / np.sqrt(values))[:, ::-1]
    assert len(got) == n * 5 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for component, share in enumerate(values[::-1] / values.sum()):
        found = got[(got.component == component + 1) & got.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        sign = np.sign(found.whitened.iloc[0] * want[0, component])
        np.testing.assert_allclose(found.whitened * sign, want[:400, component], atol=1e-8)
        np.testing.assert_allclose(found.explained, share, rtol=1e-9)
    deviation = got[got.component == 1].dropna().drop_duplicates("vec_id").sort_values("vec_id").deviation
    assert deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1)[:400].tolist()


def test_few_and_flat_vectors(spark):
    def found(rows):
        return [r.whitened for r in whitening.whitened(spark.createDataFrame(rows, SCHEMA), 3).orderBy("vec_id").collect()]

    assert found([]) == []
    assert found([(1, [1.0, 2.0])]) == [[]]
    assert found([(1, None), (2, [])]) == []
    assert found([(1, [0.0, 5.0]), (2, [2.0, 5.0]), (3, [1.0])]) == [pytest.approx([-1.0]), pytest.approx([1.0])]
