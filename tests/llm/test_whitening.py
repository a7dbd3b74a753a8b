"""Whitening against a plain eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from quarry.llm import whitening

SPECTRA = {
    "spread": 10.0 ** -np.arange(40),
    "low rank": np.r_[np.arange(1, 11), np.zeros(90)],
    "equal pairs": np.repeat(np.arange(1, 31), 2),
    "nearly equal": 1 + 1e-7 * np.arange(50),
    "one far above": np.r_[1e5, np.arange(1, 40)],
    "all equal": np.ones(20),
    "single": np.ones(1),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_no_eigenvalue_is_missed(name):
    values = SPECTRA[name].astype(float)
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found = [whitening.solve_interval(matrix, *i) for i in whitening.spectrum_intervals(matrix, 32)]
    got = np.sort(np.concatenate([v for v, _ in found]))[::-1]
    vectors = np.concatenate([v for _, v in found], axis=1)
    positive = np.sort(values[values > 5e-9 * values.max()])[::-1]
    assert min(32, len(positive)) <= len(got) and np.allclose(got, positive[:len(got)], rtol=0, atol=1e-11 * values.max())
    assert np.abs(matrix @ vectors - vectors * np.concatenate([v for v, _ in found])).max() < 1e-11 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(len(got))).max() < 1e-4


def test_counts_of_eigenvalues_below_a_shift():
    matrix = np.random.default_rng(2).normal(size=(30, 30))
    matrix += matrix.T
    shifts = np.linspace(-20, 20, 50)
    expected = (np.linalg.eigvalsh(matrix) < shifts[:, None]).sum(axis=1)
    assert whitening.eigenvalues_below(*whitening.tridiagonal(matrix), shifts).tolist() == expected.tolist()


def test_whitened_embeddings_equal_a_plain_computation(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (None, vectors[8].tolist())]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    df = spark.createDataFrame([(i, v, 1.0, 2) for i, v in rows + odd], "vec_id long, embedding array<double>, component double, n int")
    df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings_job(spark, str(tmp_path), components=4).toPandas()
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    white = (centred @ turned / np.sqrt(values))[:, ::-1][:, :4]
    assert len(got) == 4 * n and set(got.n) == {n} and got.identity_error.max() < 1e-10
    assert sorted(got.deviation) == sorted(np.repeat(((n * x - x.sum(axis=0)) ** 2).sum(axis=1), 4))
    for component in range(4):
        one = got[got.component == component + 1]
        mine = one.set_index("vec_id").whitened
        sign = np.sign(mine[0] * white[0, component])
        assert np.allclose([mine[i] for i in range(200) if i != 7], np.delete(sign * white[:200, component], 7), atol=1e-9)
        assert np.allclose(one.explained, values[-1 - component] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3])
def test_vectors_without_variance_have_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings_job(spark, str(tmp_path)).count() == 0
