"""Forecasters over the series panel.

* :func:`basis_forecast` -- a polynomial block and a Fourier block fitted
  together by least squares to the last window. The fit is linear in the
  window, so it is one (H x B) matrix per
  frequency; the small matrices are computed once and joined as a broadcast
  table of six rows, and the forecast is a JVM-side dot product.
* :func:`hybrid_forecast` -- per-series multiplicative smoothing with rates
  picked per series from a grid, and one ridge model per frequency shared by
  all its series. The ridge normal equations are summed per partition in
  NumPy and then across partitions by Spark; only the small solve happens on
  the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.series import PRESETS
from lodestar.operators.series_models import short_batches, smooth_batch

CATEGORIES = ["Macro", "Micro", "Demographic", "Industry", "Finance", "Other"]
INPUT_WIDTH = {"Yearly": 4, "Quarterly": 4, "Monthly": 12, "Weekly": 1, "Daily": 7, "Hourly": 24}


# -- polynomial then Fourier basis -------------------------------------------------

def basis_matrix(b: int, h: int, period: int, trend: int = 2, fourier: int = 8) -> np.ndarray:
    """The (h x b) map from a window of b values to h forecasts.

    The polynomial block (degree ``trend`` in t / (b + h)) and the Fourier block
    (harmonics of ``period``, all-zero columns dropped) are fitted together by
    least squares on the window and extended over the horizon. Fitting them
    together is exact for any trend-plus-season window, where fitting the
    trend first would let it absorb part of the season.
    """
    t = np.arange(b + h, dtype=float)
    tau = t / (b + h)
    cols = [tau ** k for k in range(trend + 1)]
    if period > 1:
        for k in range(1, min(fourier, period // 2) + 1):
            for fn in (np.cos, np.sin):
                c = fn(2 * np.pi * k * t / period)
                if np.abs(c[:b]).max() > 1e-9:
                    cols.append(c)
    V = np.column_stack(cols)
    return V[b:] @ np.linalg.pinv(V[:b])


def basis_forecast(panel: DataFrame, lookback: dict | None = None, trend: int = 2,
                   fourier: int = 8) -> DataFrame:
    """Forecast each series' horizon from its last B training values (B = H by default), or from all if it has fewer."""
    spark = panel.sparkSession
    rows = []
    for fq, (m, h) in PRESETS.items():
        b = (lookback or {}).get(fq, h)
        rows += [(fq, b, k, basis_matrix(k, h, m, trend, fourier).tolist()) for k in range(1, b + 1)]
    mats = spark.createDataFrame(rows, "frequency string, most int, b int, mat array<array<double>>")
    n = F.size("train_values")
    # One small matrix per frequency and number of points: about a hundred rows.
    j = panel.join(F.broadcast(mats), "frequency").where(F.col("b") == F.least(n, F.col("most")))
    window = F.slice("train_values", n - F.col("b") + 1, F.col("b"))
    fc = F.transform("mat", lambda row: F.aggregate(
        F.zip_with(row, F.col("w"), lambda a, x: a * x), F.lit(0.0), lambda acc, v: acc + v))
    return (j.withColumn("w", window)
            .select("series_id", "frequency", "category", "train_values", "test_values",
                    F.transform(fc, lambda v: F.greatest(v, F.lit(0.0))).alias("forecast")))


# -- smoothing plus a shared ridge head -----------------------------------------------

RATE_GRID = [0.1, 0.3, 0.5, 0.7, 0.9]


def _features(y, lv, s, t, width, cat_vec):
    x = y[t - width + 1:t + 1] / s[t - width + 1:t + 1] / lv[t]
    return np.concatenate([x, cat_vec, [1.0]])


def _cat_vec(cat):
    v = np.zeros(len(CATEGORIES))
    if cat in CATEGORIES:
        v[CATEGORIES.index(cat)] = 1.0
    return v


def smoothed_states(panel: DataFrame) -> DataFrame:
    """Add ``alpha, gamma, levels, seasons``: the rates with the smallest one-step error, levels and seasonal indices.

    They are NULL for series with under two values or with values that are not
    above zero, which cannot be divided into a level and a season.
    """
    alpha, gamma = (rates.ravel() for rates in np.meshgrid(RATE_GRID, RATE_GRID, indexing="ij"))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        usable = [y is not None and len(y) > 1 and bool((np.asarray(y, float) > 0).all()) for y in rows["train_values"]]
        found = iter(smooth_batch(rows[usable], alpha, gamma))
        out = []
        for ok in usable:
            if ok:
                levels, seasons, errors = next(found)
                k = int(errors.argmin())
                # Copies, as a row of the array would keep the states of all other rates in memory.
                out.append((alpha[k], gamma[k], levels[k].copy(), seasons[k].copy()))
            else:
                out.append((None, None, None, None))
        return rows.assign(**{name: list(c) for name, c in zip(("alpha", "gamma", "levels", "seasons"), zip(*out, strict=True), strict=True)}
                           if out else {"alpha": [], "gamma": [], "levels": [], "seasons": []})

    def run(batches):
        for rows in short_batches(batches):
            yield best(rows)

    return panel.mapInPandas(run, _schema(panel) + ", alpha double, gamma double, levels array<double>, seasons array<double>")


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def normal_equations(states: DataFrame, rows: int = 100) -> DataFrame:
    """Per frequency: sums of X'X and X'Y over every normalised window, as flat arrays.

    ``rows`` series at a time are turned into NumPy arrays.
    """
    kind = pa.schema([("frequency", pa.string()), ("xtx", pa.list_(pa.float64())), ("xty", pa.list_(pa.float64())), ("n", pa.int64())])

    def run(batches):
        acc = {}
        for pdf in (batch.slice(start, rows).to_pandas() for batch in batches for start in range(0, batch.num_rows, rows)):
            for fq, cat, y, lv, s in zip(pdf["frequency"], pdf["category"], pdf["train_values"],
                                         pdf["levels"], pdf["seasons"]):
                if lv is None or fq not in PRESETS:
                    continue
                y, lv, s = np.asarray(y, float), np.asarray(lv, float), np.asarray(s, float)
                h, width = PRESETS[fq][1], INPUT_WIDTH[fq]
                ts = range(width - 1, len(y) - h)
                if len(ts) == 0:
                    continue
                cv = _cat_vec(cat)
                X = np.array([_features(y, lv, s, t, width, cv) for t in ts])
                Y = np.array([y[t + 1:t + 1 + h] / s[t + 1:t + 1 + h] / lv[t] for t in ts])
                xtx, xty, cnt = acc.get(fq, (0.0, 0.0, 0))
                acc[fq] = (xtx + X.T @ X, xty + X.T @ Y, cnt + len(ts))
        sums = [(fq, np.ravel(a).tolist(), np.ravel(b).tolist(), c) for fq, (a, b, c) in acc.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(kind.names, row, strict=True)) for row in sums], kind)

    parts = states.select("frequency", "category", "train_values", "levels", "seasons").mapInArrow(
        run, "frequency string, xtx array<double>, xty array<double>, n long")
    # Sum the per-partition arrays element-wise across partitions.
    a = parts.select("frequency", F.posexplode("xtx").alias("i", "v")).groupBy("frequency", "i").agg(F.sum("v").alias("v"))
    b = parts.select("frequency", F.posexplode("xty").alias("i", "v")).groupBy("frequency", "i").agg(F.sum("v").alias("v"))
    a = a.groupBy("frequency").agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("xtx"))
    b = b.groupBy("frequency").agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("xty"))
    return a.join(b, "frequency").select("frequency", F.transform("xtx", lambda z: z["v"]).alias("xtx"),
                                         F.transform("xty", lambda z: z["v"]).alias("xty"))


def solve_heads(eqs: DataFrame, ridge: float = 1.0) -> dict:
    """Ridge weights per frequency from the summed normal equations (small solves on the driver)."""
    heads = {}
    for r in eqs.collect():
        fq = r["frequency"]
        d = INPUT_WIDTH[fq] + len(CATEGORIES) + 1
        h = PRESETS[fq][1]
        A = np.array(r["xtx"]).reshape(d, d)
        B = np.array(r["xty"]).reshape(d, h)
        heads[fq] = np.linalg.solve(A + ridge * np.eye(d), B)
    return heads


def hybrid_forecast(panel: DataFrame, ridge: float = 1.0) -> DataFrame:
    """Add each series' ``forecast`` of its horizon.

    A ridge head shared by the frequency's series is applied to the last
    normalised window and brought back by the series' level and seasonal indices
    (the last cycle repeated), with 0 as the least value. Series that cannot be
    smoothed or are shorter than the window repeat their last season; only a
    series without values or of an unknown frequency has a NULL forecast.
    """
    states = smoothed_states(panel).checkpoint()
    heads = solve_heads(normal_equations(states), ridge)

    def forecast(fq, cat, y, levels, seasons) -> list[float] | None:
        if fq not in PRESETS or y is None or not len(y):
            return None
        y, (m, h) = np.asarray(y, float), PRESETS[fq]
        n, width = len(y), INPUT_WIDTH[fq]
        if levels is None or fq not in heads or n < width:
            return y[-min(m, n):][np.arange(h) % min(m, n)].tolist()
        levels, seasons = np.asarray(levels, float), np.asarray(seasons, float)[-n - m:]
        z = _features(y, levels, seasons, n - 1, width, _cat_vec(cat)) @ heads[fq]
        return np.maximum(0.0, z * levels[-1] * seasons[n + np.arange(h) % m]).tolist()

    @F.pandas_udf("array<double>")
    def forecasts(fq: pd.Series, cat: pd.Series, y: pd.Series, levels: pd.Series, seasons: pd.Series) -> pd.Series:
        return pd.Series([forecast(*row) for row in zip(fq, cat, y, levels, seasons, strict=True)], dtype=object)

    def last(name: str, n: int):
        return F.slice(name, F.greatest(F.size(name) - n + 1, F.lit(1)), n)

    # A forecast needs only the last window and season, so no whole series goes to Python again.
    cycle = max(m for m, _ in PRESETS.values())
    recent = max(cycle, *INPUT_WIDTH.values())
    # Marked as not deterministic so that a filter on the forecast does not make it twice.
    made = forecasts.asNondeterministic()("frequency", "category", last("train_values", recent), last("levels", recent),
                                          last("seasons", recent + cycle))
    return states.select(*panel.columns, made.alias("forecast"))
