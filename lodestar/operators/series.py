"""Series panels: one row per series with its training and test values as arrays.

A series is one row, so per-series work needs no shuffle: windows, lags and
error measures are higher-order array functions evaluated JVM-side, and the
sequential recursions (smoothing, soft-DTW, unit-root tests, ARIMA) run in
Arrow-batched ``mapInPandas`` over many series at a time. Only reports across
series (per category, per frequency) aggregate, and those combine map-side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequency presets: seasonal period m and horizon H.
PRESETS = {"Yearly": (1, 6), "Quarterly": (4, 8), "Monthly": (12, 18), "Weekly": (1, 13),
           "Daily": (7, 14), "Hourly": (24, 48)}
# Per-frequency chop lengths and ARIMA orders (p, d, q).
CHOP_LENGTHS = {"Yearly": 25, "Quarterly": 72, "Monthly": 72, "Weekly": 72, "Daily": 200, "Hourly": 72}
ARIMA_ORDERS = {"Yearly": (2, 0, 1), "Quarterly": (4, 0, 2), "Monthly": (3, 0, 2), "Weekly": (5, 0, 2),
                "Daily": (17, 1, 2), "Hourly": (6, 1, 5)}


def _lookup(table: dict, key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in table.items() for x in kv]), key)


def period(freq: Column | str = "frequency") -> Column:
    f = F.col(freq) if isinstance(freq, str) else freq
    return _lookup({k: v[0] for k, v in PRESETS.items()}, f)


def horizon(freq: Column | str = "frequency") -> Column:
    f = F.col(freq) if isinstance(freq, str) else freq
    return _lookup({k: v[1] for k, v in PRESETS.items()}, f)


def indices(n: Column, start: Column | int = 0) -> Column:
    """0-based positions start..n-1 as an array; empty when there are none."""
    s = F.lit(start) if isinstance(start, int) else start
    return F.when(n > s, F.sequence(s, n - 1)).otherwise(F.array().cast("array<int>"))


def seasonal_naive(train: Column, test: Column, m: Column) -> Column:
    """f[j] = train[n - m + (j mod m)] for each test position j."""
    n = F.size(train)
    return F.transform(indices(F.size(test)), lambda j: F.get(train, n - m + j % m))


def mase_scale(z: Column, lag: Column) -> Column:
    """mean |z[t] - z[t-lag]| over t >= lag; NULL without such t."""
    n = F.size(z)
    s = F.aggregate(indices(n, lag), F.lit(0.0), lambda acc, t: acc + F.abs(F.get(z, t) - F.get(z, t - lag)))
    return F.when(n > lag, s / (n - lag))


def array_mean(a: Column) -> Column:
    return F.when(F.size(a) > 0, F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v) / F.size(a))


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v)


def with_naive_errors(panel: DataFrame) -> DataFrame:
    """Add m, H, the seasonal naive forecast f and the errors e = y - f."""
    m = period()
    out = panel.withColumn("m", m).withColumn("h", horizon())
    out = out.withColumn("f", seasonal_naive(F.col("train_values"), F.col("test_values"), F.col("m")))
    return out.withColumn("e", F.zip_with("test_values", "f", lambda y, f: y - f))


def abs_pct(y: Column, f: Column) -> Column:
    """|y - f| / (|y| + |f|), counting 0/0 as 0."""
    d = F.abs(y) + F.abs(f)
    return F.when(d > 0, F.abs(y - f) / d).otherwise(F.lit(0.0))


def naive_scores(panel: DataFrame) -> DataFrame:
    """Per series: sMAPE, MASE (history scale at lag m), point count and error sums."""
    p = with_naive_errors(panel)
    ae = F.zip_with("test_values", "f", abs_pct)
    scale = mase_scale(F.col("train_values"), F.col("m"))
    mean_abs = array_mean(F.transform("e", lambda e: F.abs(e)))
    return p.select(
        "series_id", "frequency", "category", "m", "h", "test_values", "f", "e",
        (F.lit(200.0) * array_mean(ae)).alias("smape"),
        array_sum(ae).alias("sum_ae"), F.size("e").alias("points"),
        F.when(scale > 0, F.lit(100.0) * mean_abs / scale).alias("mase"))


def pinball(e: Column, tau: float) -> Column:
    return F.transform(e, lambda x: F.greatest(F.lit(tau) * x, F.lit(tau - 1.0) * x))


def smooth_l1(e: Column) -> Column:
    return F.transform(e, lambda x: F.when(F.abs(x) < 1, x * x / 2.0).otherwise(F.abs(x) - 0.5))


def length_stats(panel: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of training lengths."""
    n = F.size("train_values").cast("double")
    return panel.groupBy("frequency").agg(
        F.count(F.lit(1)).alias("count"), F.avg(n).alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp(n)).alias("std"), F.min(n).alias("min"),
        F.percentile(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"), F.max(n).alias("max")
    ).select("frequency", "count", "mean", "std", "min", F.col("q")[0].alias("q25"),
             F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def chop(panel: DataFrame, length: int | None = None) -> DataFrame:
    """Drop series shorter than L; keep the last L training points (L per frequency by default)."""
    L = F.lit(length) if length is not None else _lookup(CHOP_LENGTHS, F.col("frequency"))
    n = F.size("train_values")
    return (panel.where(n >= L)
            .select("series_id", "frequency", F.slice("train_values", n - L + 1, L).alias("train_values"),
                    "test_values"))


def with_validation(panel: DataFrame) -> DataFrame:
    """Cut the last horizon of the history off as ``validation_values`` and the rest to the frequency's chop length.

    Series with less history than that, and those of unknown frequencies, get NULL in ``train_values``.
    """
    length, n = _lookup(CHOP_LENGTHS, F.col("frequency")), F.size("train_values")
    rest = n - horizon()
    return panel.withColumns({
        "train_values": F.when(rest >= length, F.slice("train_values", rest - length + 1, length)),
        "validation_values": F.when(rest >= length, F.slice("train_values", rest + 1, horizon()))})


def category_indicators(panel: DataFrame) -> DataFrame:
    """Add ``indicators``: a 0 or 1 for each category among the frequency's series, in ascending order."""
    categories = panel.groupBy("frequency").agg(F.sort_array(F.collect_set("category")).alias("_all"))
    return (panel.join(F.broadcast(categories), "frequency")  # one row for each frequency
            .withColumn("indicators", F.transform("_all", lambda c: F.coalesce((c == F.col("category")).cast("int"), F.lit(0))))
            .drop("_all"))


def sliding_windows(panel: DataFrame, b: int | None = None, h: int | None = None) -> DataFrame:
    """Rows (i, y[i-B..i-1], y[i..i+H-1]) for B <= i < n - H; B = H = the preset horizon by default."""
    H = F.lit(h) if h is not None else horizon()
    B = F.lit(b) if b is not None else H
    y, n = F.col("train_values"), F.size("train_values")
    starts = F.when(n - H > B, F.sequence(B, n - H - 1)).otherwise(F.array().cast("array<int>"))
    return panel.select("series_id", "train_values", B.alias("b"), H.alias("hh"), F.explode(starts).alias("i")) \
        .select("series_id", F.col("i").cast("int"),
                F.slice(y, F.col("i") - F.col("b") + 1, F.col("b")).alias("inputs"),
                F.slice(y, F.col("i") + 1, F.col("hh")).alias("targets"))


def strided_windows(panel: DataFrame, b: int | None = None, h: int | None = None,
                    overlap: int = 1) -> DataFrame:
    """Windows starting at s = w * ceil(B / overlap) for w < floor((n - B - H) / stride)."""
    H = F.lit(h) if h is not None else horizon()
    B = F.lit(b) if b is not None else H
    stride = F.ceil(B / F.lit(overlap)).cast("int")
    y, n = F.col("train_values"), F.size("train_values")
    count = F.floor((n - B - H) / stride).cast("int")
    ws = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return panel.select("series_id", "train_values", B.alias("b"), H.alias("hh"), stride.alias("st"),
                        F.explode(ws).alias("w")).select(
        "series_id", F.col("w").cast("int"),
        F.slice(y, F.col("w") * F.col("st") + 1, F.col("b")).alias("inputs"),
        F.slice(y, F.col("w") * F.col("st") + F.col("b") + 1, F.col("hh")).alias("targets"))


def difference(panel: DataFrame, lags=(48, 1)) -> DataFrame:
    """Apply z[t] = y[t] - y[t - lag] for each lag in turn; the first sum(lags) points go."""
    def point(t: Column, lags) -> Column:
        """The value at t after all lags, written out in the given values, so that no step is repeated."""
        if not lags:
            return F.get("train_values", t)
        return point(t, lags[:-1]) - point(t - lags[-1], lags[:-1])

    total = sum(lags)
    values = F.transform("train_values", lambda _, t: point(t, lags))
    out = panel.select("series_id", F.posexplode(values).alias("t", "value"))
    return out.where(F.col("t") >= total).select("series_id", F.col("t").cast("int"), "value")


def acf_values(y: np.ndarray, max_lag: int) -> np.ndarray | None:
    """Autocorrelations at lags 1 to ``max_lag``, fewer for a short series, all from one Fourier transform."""
    lags = min(max_lag, len(y) - 1)
    if lags < 1:
        return None
    centred = y - y.mean()
    power = np.fft.rfft(centred, 1 << (2 * len(y) - 1).bit_length())
    total = centred @ centred
    sums = np.fft.irfft(power * power.conj())[1:lags + 1]
    return sums / total if total > 0 else np.full(lags, np.nan)


def acf(panel: DataFrame, max_lag: int = 20) -> DataFrame:
    """Autocorrelation at lags 1..L (k < n) about the series mean, over the full sum of squares; NULL for constant series."""
    def run(batches):
        for rows in batches:
            yield pd.DataFrame({"series_id": rows["series_id"], "acf": [
                acf_values(np.asarray(y, float), max_lag) for y in rows["train_values"]]})

    found = panel.select("series_id", "train_values").where("train_values is not null").mapInPandas(
        run, "series_id string, acf array<double>")
    return found.select("series_id", F.posexplode("acf").alias("at", "acf")).select(
        "series_id", (F.col("at") + 1).cast("int").alias("lag"), F.nanvl("acf", F.lit(None)).alias("acf"))
