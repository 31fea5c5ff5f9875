import numpy as np
import pandas as pd
import pytest

from lodestar.operators import forecasters as fcs
from lodestar.operators import series as ser
from lodestar.operators import series_models as sm
from lodestar.plans import forecasting as fc
from lodestar.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (fc.seasonal_naive_scores, fc.SEASONAL_NAIVE_SCORES_SQL),
    (fc.pinball_loss, fc.PINBALL_LOSS_SQL),
    (fc.weighted_quantile_loss, fc.WEIGHTED_QUANTILE_LOSS_SQL),
    (fc.smooth_l1, fc.SMOOTH_L1_SQL),
    (fc.forecast_report, fc.FORECAST_REPORT_SQL),
    (fc.pooled_mase, fc.POOLED_MASE_SQL),
    (fc.series_length_stats, fc.SERIES_LENGTH_STATS_SQL),
    (fc.chop_series, fc.CHOP_SERIES_SQL),
    (fc.sliding_windows, fc.SLIDING_WINDOWS_SQL),
    (fc.difference, fc.DIFFERENCE_SQL),
    (fc.acf, fc.ACF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _panel(spark, rows):
    return spark.createDataFrame(rows, "series_id string, frequency string, category string, "
                                       "train_values array<double>, test_values array<double>")


def test_windows_small_case(spark):
    p = _panel(spark, [("s", "Yearly", "Macro", [float(i) for i in range(10)], [1.0])])
    assert ser.sliding_windows(p, 3, 2).count() == 5
    assert ser.strided_windows(p, 3, 2).count() == 1
    first = ser.sliding_windows(p, 3, 2).orderBy("i").first()
    assert first.i == 3 and first.inputs == [0.0, 1.0, 2.0] and first.targets == [3.0, 4.0]


def test_seasonal_naive_small_case(spark):
    from pyspark.sql import functions as F
    p = _panel(spark, [("s", "Quarterly", "Macro", [1.0, 1.0, 110.0, 180.0], [100.0, 200.0, 105.0])])
    f = p.select(ser.seasonal_naive(F.col("train_values"), F.col("test_values"), F.lit(2)).alias("f")).first().f
    assert f == [110.0, 180.0, 110.0]


def test_holt_winters_small_case():
    lv, s = sm.holt_winters_arrays(np.array([10, 20, 12, 22.0]), 2, 0.5, 0.5)
    assert lv == pytest.approx([10, 15, 13.5, 16.178571], abs=1e-6)
    assert s == pytest.approx([1, 1, 1, 1.166667, 0.944444, 1.263245], abs=1e-6)


def test_soft_dtw_small_case():
    loss, A = sm.soft_dtw_batch(np.array([[0, 1.0]]), np.array([[0, 1.0]]), 1.0)
    assert loss[0] == pytest.approx(-0.551445, abs=1e-6)
    assert A[0, 0, 1] == pytest.approx(0.211942, abs=1e-6)


def test_soft_dtw_alignment_is_the_gradient():
    rng = np.random.default_rng(1)
    y, f = rng.normal(size=(1, 4)), rng.normal(size=(1, 4))
    _, A = sm.soft_dtw_batch(y, f, 0.5)
    # Perturb one cost cell through f: d loss / d f[j] = sum_i A[i,j] * -2 (y[i] - f[j]).
    eps = 1e-6
    for j in range(4):
        f2 = f.copy()
        f2[0, j] += eps
        num = (sm.soft_dtw_batch(y, f2, 0.5)[0][0] - sm.soft_dtw_batch(y, f, 0.5)[0][0]) / eps
        ana = float((A[0, :, j] * -2 * (y[0] - f[0, j])).sum())
        assert num == pytest.approx(ana, rel=1e-3, abs=1e-5)


def test_soft_dtw_tends_to_dtw():
    y, f = np.array([[0.0, 1.0, 2.0]]), np.array([[0.0, 2.0, 2.0]])
    loss, _ = sm.soft_dtw_batch(y, f, 1e-4)
    assert loss[0] == pytest.approx(1.0, abs=1e-3)  # plain DTW: align 1 with 2 once


def test_pacf_of_ar1():
    assert sm.durbin_levinson(np.array([0.5, 0.25, 0.125])) == pytest.approx([0.5, 0.0, 0.0], abs=1e-12)


def test_adf_separates_noise_from_random_walk():
    e = np.random.default_rng(0).normal(size=400)
    assert sm.adf(e)[1] < 0.01
    assert sm.adf(np.cumsum(e))[1] > 0.1


def test_arima_recovers_ar_coefficient():
    rng = np.random.default_rng(2)
    y = np.zeros(2000)
    for t in range(1, 2000):
        y[t] = 0.6 * y[t - 1] + rng.normal()
    ar, ma, c, f = sm.arima_fit_forecast(y + 50, 1, 0, 0, 3)
    assert ar[0] == pytest.approx(0.6, abs=0.05)


def test_basis_matrix_reproduces_a_quadratic():
    from lodestar.operators.forecasters import basis_matrix
    b, h = 12, 6
    t = np.arange(b + h) / (b + h)
    y = 3 + 2 * t - 5 * t ** 2
    assert basis_matrix(b, h, 1) @ y[:b] == pytest.approx(y[b:], abs=1e-9)


def test_basis_matrix_reproduces_a_season():
    from lodestar.operators.forecasters import basis_matrix
    b, h, m = 24, 12, 12
    t = np.arange(b + h)
    y = 10 + np.sin(2 * np.pi * t / m)
    assert basis_matrix(b, h, m) @ y[:b] == pytest.approx(y[b:], abs=1e-6)


def test_hybrid_beats_seasonal_naive(spark, sf001):
    hybrid = {r.category: r for r in fc.forecast_panel_report(spark, sf001).collect()}
    naive = {r.category: r for r in fc.forecast_report(spark, sf001).collect()}
    assert hybrid["Overall"].smape < naive["Overall"].smape


def test_gp_forecast_beats_naive_on_a_season():
    t = np.arange(240)
    y = 50 + 10 * np.sin(2 * np.pi * t / 12) + np.random.default_rng(0).normal(0, 1, 240)
    mean, lo, hi = sm.gp_fit_forecast(y[:-12], 12, 12)
    truth = y[-12:]
    assert np.mean(np.abs(np.array(mean) - truth)) < np.mean(np.abs(y[-24:-12] - truth))
    assert np.mean((np.array(lo) <= truth) & (truth <= np.array(hi))) >= 0.75


def test_gp_job_runs(spark, sf001):
    out = fc.gp_forecast(spark, sf001, steps=5).collect()
    assert out and all(r.mean is None or len(r.mean) == len(r.lower) for r in out)


def test_series_smoothed_together_equal_single_ones():
    rng = np.random.default_rng(1)
    series = [rng.uniform(1, 9, n) for n in (30, 2, 0, 17, 30, 1)]
    alpha, gamma = np.array([0.2, 0.9]), np.array([0.5, 0.1])
    for most in (4_000_000, 50):
        for y, (levels, seasons, errors) in zip(series, sm.smooth_together(series, 4, alpha, gamma, most), strict=True):
            for k in range(2):
                level, season, error = [], [1.0] * 4, 0.0
                for t, v in enumerate(y):
                    error += (v - level[-1] * season[t]) ** 2 if t else 0
                    level.append(alpha[k] * v / season[t] + (1 - alpha[k]) * level[-1] if t else v / season[t])
                    season.append(gamma[k] * v / level[-1] + (1 - gamma[k]) * season[t])
                assert np.allclose(levels[k], level) and np.allclose(seasons[k], season) and np.isclose(errors[k], error)


def test_every_series_gets_a_forecast(spark):
    panel = spark.createDataFrame(
        [("ok", "Yearly", "Macro", [float(5 + i % 4) for i in range(40)]), ("zero", "Quarterly", "Micro", [0.0, 1.0, 2.0, 3.0, 4.0]),
         ("short", "Yearly", "Other", [7.0]), ("none", "Yearly", "Other", []), ("odd", "Secondly", "Other", [1.0])],
        "series_id string, frequency string, category string, train_values array<double>")
    got = {r.series_id: r.forecast for r in fcs.hybrid_forecast(panel).collect()}
    assert len(got["ok"]) == 6 and got["zero"] == [1.0, 2.0, 3.0, 4.0] * 2 and got["short"] == [7.0] * 6
    assert got["none"] is None and got["odd"] is None


def test_series_are_smoothed_a_few_at_a_time():
    rows = pd.DataFrame({"train_values": [[1.0] * n for n in (60, 50, 200, 0, 40, 50)]})
    parts = [[len(y) for y in part["train_values"]] for part in sm.short_batches(iter([rows]), 100)]
    assert parts == [[60], [50], [200], [0, 40, 50]]


def test_shared_model_is_the_same_however_few_series_are_held_at_once(spark, sf001):
    states = fcs.smoothed_states(read_table(spark, sf001, "series_panel")).checkpoint()
    one, many = (fcs.solve_heads(fcs.normal_equations(states, rows)) for rows in (1, 1000))
    assert one and one.keys() == many.keys()
    assert all(np.allclose(one[name], many[name]) for name in one)
