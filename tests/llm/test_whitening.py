import numpy as np
import pytest

from lodestar.llm.whitening import fit, pair_squares, whiten, whole_vectors


def made_up(n=400, width=6, seed=2):
    """Invented vectors with related dimensions, a large mean and repeats."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) + 30
    return np.concatenate([rows, rows[:1].repeat(300, 0)]).astype(np.float32)


def test_whitened_vectors_equal_a_direct_computation(spark):
    vectors = made_up()
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "key bigint, v array<float>").selectExpr("key", "v", "'x' as x", "1 as vec_id")
    whole = whole_vectors(table, "key", "v")
    model = fit(whole, 3)
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    different = np.unique(x, axis=0)
    assert model.n == len(different) and model.sums == different.sum(0).tolist()
    values, parts = np.linalg.eigh(np.cov(different.T, bias=True))
    assert np.allclose(model.explained, values[::-1][:3] / values.sum()) and model.identity_error < 1e-9
    got = {r.vec_id: r for r in whiten(whole, model).collect()}
    assert sorted(got) == [*range(len(vectors))]
    expected = (x - different.mean(0)) @ parts[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = np.array([got[i].whitened for i in range(len(vectors))])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    exact = ((model.n * x - different.sum(0)) ** 2).sum(1).tolist()
    assert [int(got[i].deviation) for i in range(len(vectors))] == exact


def test_sums_of_squares_stay_exact_for_large_values():
    values = np.array([[2**40, -(2**40) + 1], [3, 5]])
    got = {(i, j): total for i, j, total in pair_squares(values)}
    assert got == {(0, 0): 2**80 + 9, (1, 1): (2**40 - 1)**2 + 25, (0, 1): 1 + 64}


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_components(spark, rows):
    whole = whole_vectors(spark.createDataFrame([*enumerate(rows)], "vec_id bigint, embedding array<float>"))
    model = fit(whole)
    assert len(model.components) == 0 and model.explained == []
    assert [r.whitened for r in whiten(whole, model).collect()] == [[]] * len(rows)
