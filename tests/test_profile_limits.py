import time

import numpy as np
from pyspark.sql import functions as F

from lodestar.operators import features as fe
from lodestar.operators.series_models import gp_fit_forecast, toeplitz_solve
from lodestar.operators.stats import exact_quantiles


def test_quantiles_of_many_values(spark):
    rows = spark.range(200_000).select((F.xxhash64("id") % 100_000 / 7).alias("a"), F.when(F.col("id") < 3, F.col("id")).alias("b"),
                                       F.lit(None).cast("double").alias("c"), F.lit(2.5).alias("d"))
    got = {r[0]: r[1] for r in exact_quantiles(rows, {c: F.col(c) for c in "abcd"}, [0, 0.25, 0.5, 0.9, 1]).collect()}
    values = np.array([r[0] for r in rows.select("a").collect()])
    assert np.allclose(got["a"], np.quantile(values, [0, 0.25, 0.5, 0.9, 1]))
    assert np.allclose(got["b"], [0, 0.5, 1, 1.8, 2]) and got["d"] == [2.5] * 5 and "c" not in got
    assert fe.fit_medians(rows, ["b", "c"]) == {"b": 1.0, "c": None}


def test_toeplitz_solver():
    first, right = 0.9 ** np.arange(40), np.random.default_rng(1).normal(size=(40, 3))
    matrix = first[np.abs(np.subtract.outer(np.arange(40), np.arange(40)))]
    assert np.allclose(matrix @ toeplitz_solve(first, right), right)


def test_process_forecast_depends_on_old_values():
    y = 10 + np.sin(np.arange(600) / 2)
    other = y.copy()
    other[:100] += 30
    assert not np.allclose(gp_fit_forecast(y, 6, 12)[0], gp_fit_forecast(other, 6, 12)[0], atol=1e-3)


def test_long_series_need_one_recursion_for_all_right_sides():
    first = np.exp(-np.arange(3000) / 50.0)
    first[0] += 1e-4
    right = np.random.default_rng(1).normal(size=(3000, 40))
    start = time.process_time()
    x = toeplitz_solve(first, right)
    many = time.process_time() - start
    start = time.process_time()
    toeplitz_solve(first, right[:, :1])
    assert many < 10 * (time.process_time() - start)
    lags = np.abs(np.subtract.outer(np.arange(3000), np.arange(3000)))
    assert np.abs(first[lags] @ x - right).max() < 1e-8
