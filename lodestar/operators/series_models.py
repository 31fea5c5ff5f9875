"""Per-series numerical kernels run inside Spark tasks over Arrow batches.

Each function here maps a batch of series rows (pandas) to result rows; the
Spark-facing wrappers run them with ``mapInPandas`` so many series share one
Python call and each series stays within one task. No series is ever gathered
with others into one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.series import ARIMA_ORDERS, PRESETS


def sigmoid(x: float) -> float:
    return 1.0 / (1.0 + math.exp(-x))


DEFAULT_RATE = sigmoid(0.5)


# -- Holt-Winters, multiplicative, no trend --------------------------------------

def smooth_together(series: list[np.ndarray], m: int, alpha: np.ndarray, gamma: np.ndarray, most: int = 4_000_000):
    """Levels, seasonal indices and squared one-step errors of many series, walking through time once.

    l[0] = y[0]/s[0]; l[t] = alpha*y[t]/s[t] + (1-alpha)*l[t-1];
    s[t+m] = gamma*y[t]/l[t] + (1-gamma)*s[t], and s starts at 1.

    For each series in turn come l[0..n-1] and s[0..n+m-1], a row for each pair of
    rates, and the sum of errors. Series of similar length walk together, up to
    ``most`` numbers at a time.
    """
    out, order = [None] * len(series), sorted(range(len(series)), key=lambda i: -len(series[i]))
    while order:
        longest = len(series[order[0]])
        size = max(1, most // (max(1, longest) * len(alpha)))
        own, order = order[:size], order[size:]
        lengths = np.array([len(series[i]) for i in own])
        y = np.ones((longest, len(own)))
        for k, i in enumerate(own):
            y[:lengths[k], k] = series[i]
        a, g = alpha[:, None], gamma[:, None]
        levels, seasons = np.empty((longest, len(alpha), len(own))), np.ones((longest + m, len(alpha), len(own)))
        errors, live = np.zeros((len(alpha), len(own))), len(own)
        for t in range(longest):
            while lengths[live - 1] <= t:  # shorter series have ended
                live -= 1
            season, value = seasons[t, :, :live], y[t, :live]
            if t:
                before = levels[t - 1, :, :live]
                errors[:, :live] += (value - before * season) ** 2
                level = a * value / season + (1 - a) * before
            else:
                level = value / season
            levels[t, :, :live] = level
            seasons[t + m, :, :live] = g * value / level + (1 - g) * season
        for k, i in enumerate(own):
            out[i] = levels[:lengths[k], :, k].T, seasons[:lengths[k] + m, :, k].T, errors[:, k]
    return out


def holt_winters_arrays(y: np.ndarray, m: int, alpha: float, gamma: float):
    """Levels l[0..n-1] and seasonal indices s[0..n+m-1] of one series."""
    levels, seasons, _ = smooth_together([y], m, np.array([alpha]), np.array([gamma]))[0]
    return levels[0], seasons[0]


def smooth_batch(rows: pd.DataFrame, alpha: np.ndarray, gamma: np.ndarray) -> list[tuple]:
    """:func:`smooth_together` for the series of a batch, whatever their frequencies."""
    series = [np.asarray(y, float) for y in rows["train_values"]]
    out, seasons = [None] * len(rows), rows["frequency"].map({k: v[0] for k, v in PRESETS.items()}).fillna(1).astype(int)
    for m in seasons.unique():
        own = np.flatnonzero(seasons == m)
        for i, found in zip(own, smooth_together([series[i] for i in own], int(m), alpha, gamma), strict=True):
            out[i] = found
    return out


def short_batches(batches: Iterator[pd.DataFrame], most: int = 100_000) -> Iterator[pd.DataFrame]:
    """Cut batches of series so that each part holds at most about ``most`` values, or one series."""
    for rows in batches:
        ends = rows["train_values"].map(lambda y: 0 if y is None else len(y)).cumsum().to_numpy()
        start = 0
        while start < len(rows):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield rows.iloc[start:end]
            start = end


def holt_winters(panel: DataFrame, alpha: float = DEFAULT_RATE, gamma: float = DEFAULT_RATE) -> DataFrame:
    """Per series: arrays of levels and of the seasonal indices s[t] for t < n."""
    def run(batches):
        for rows in short_batches(batches):
            found = smooth_batch(rows, np.array([alpha]), np.array([gamma]))
            yield pd.DataFrame({"series_id": rows["series_id"], "levels": [levels[0] for levels, _, _ in found],
                                "seasons": [seasons[0][:levels.shape[1]] for levels, seasons, _ in found]})

    return panel.select("series_id", "frequency", "train_values").mapInPandas(
        run, "series_id string, levels array<double>, seasons array<double>")


# -- soft dynamic time warping ----------------------------------------------------

def soft_dtw_batch(y: np.ndarray, f: np.ndarray, gamma: float):
    """Soft-DTW loss and expected alignment for a batch of pairs (B x H).

    A cell's loss is its squared difference plus the soft minimum of the three
    cells it can be reached from. The soft minimum weighs these by shares that
    add up to one. Every path ends in the last cell, so a cell's part in the
    expected alignment is what the cells after it pass back by their shares.
    All parts lie between 0 and 1, however large the losses are.
    """
    moves = ((1, 1), (1, 0), (0, 1))
    size, rows, cols = len(y), y.shape[1], f.shape[1]
    total = np.full((size, rows + 1, cols + 1), np.inf)
    total[:, 0, 0] = 0.0
    shares = np.zeros((size, rows + 1, cols + 1, len(moves)))
    for i in range(1, rows + 1):
        for j in range(1, cols + 1):
            before = np.stack([total[:, i - di, j - dj] for di, dj in moves], axis=1)
            least = before.min(axis=1, keepdims=True)
            weight = np.exp((least - before) / gamma)
            mass = weight.sum(axis=1, keepdims=True)
            shares[:, i, j] = weight / mass
            total[:, i, j] = (y[:, i - 1] - f[:, j - 1]) ** 2 + (least - gamma * np.log(mass))[:, 0]
    part = np.zeros((size, rows + 1, cols + 1))
    part[:, rows, cols] = 1.0
    for i in range(rows, 0, -1):
        for j in range(cols, 0, -1):
            for k, (di, dj) in enumerate(moves):
                part[:, i - di, j - dj] += part[:, i, j] * shares[:, i, j, k]
    return total[:, rows, cols], part[:, 1:, 1:]


def soft_dtw_scores(scored: DataFrame, gamma: float = 0.01, alpha: float = 0.5) -> DataFrame:
    """Per series: soft-DTW loss between y and f, the shape-time score and the delay.

    ``scored`` has series_id, frequency, test_values (y) and f of equal length.
    score = alpha * loss + (1 - alpha) * sum A[i,j] (i-j)^2 / H^2. The delay is the
    mean of j - i under the alignment A: positive if f shows the pattern of y too late.
    """
    def run(batches):
        for pdf in batches:
            ys = [np.asarray(v, dtype=float) for v in pdf["test_values"]]
            fs = [np.asarray(v, dtype=float) for v in pdf["f"]]
            loss = np.full(len(pdf), np.nan)
            score = np.full(len(pdf), np.nan)
            delay = np.full(len(pdf), np.nan)
            by_len = {}
            for k, (y, f) in enumerate(zip(ys, fs)):
                if len(y) and len(y) == len(f) and np.all(np.isfinite(f)):
                    by_len.setdefault(len(y), []).append(k)
            for h, ks in by_len.items():
                lb, A = soft_dtw_batch(np.stack([ys[k] for k in ks]), np.stack([fs[k] for k in ks]), gamma)
                idx = np.arange(h)
                w = (idx[:, None] - idx[None, :]) ** 2
                temporal = (A * w).sum(axis=(1, 2)) / (h * h)
                delay[ks] = (A * (idx[None, :] - idx[:, None])).sum(axis=(1, 2)) / A.sum(axis=(1, 2))
                loss[ks] = lb
                score[ks] = alpha * lb + (1 - alpha) * temporal
            yield pd.DataFrame({"series_id": pdf["series_id"], "frequency": pdf["frequency"],
                                "loss": loss, "score": score, "delay": delay})

    return scored.select("series_id", "frequency", "test_values", "f").mapInPandas(
        run, "series_id string, frequency string, loss double, score double, delay double")


# -- partial autocorrelation --------------------------------------------------------

def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """PACF values for lags 1..len(r) from autocorrelations r[1..L] (Yule-Walker)."""
    L = len(r)
    out = np.full(L, np.nan)
    phi = np.zeros(0)
    for k in range(1, L + 1):
        rk = r[k - 1]
        if k == 1:
            new = np.array([rk])
        else:
            den = 1.0 - np.dot(phi, r[:k - 1])
            if den == 0:
                break
            pkk = (rk - np.dot(phi, r[k - 2::-1])) / den
            new = np.concatenate([phi - pkk * phi[::-1], [pkk]])
        phi = new
        out[k - 1] = phi[-1]
    return out


def pacf_from_acf(acf_lists: DataFrame) -> DataFrame:
    """acf_lists: (series_id, acf array ordered by lag) -> (series_id, lag, pacf)."""
    def run(batches):
        for pdf in batches:
            rows = []
            for sid, r in zip(pdf["series_id"], pdf["acf"]):
                r = np.asarray([np.nan if v is None else v for v in r], dtype=float)
                if len(r) == 0 or np.isnan(r).any():
                    rows += [(sid, k + 1, None) for k in range(len(r))]
                    continue
                p = durbin_levinson(r)
                rows += [(sid, k + 1, None if np.isnan(v) else float(v)) for k, v in enumerate(p)]
            yield pd.DataFrame(rows, columns=["series_id", "lag", "pacf"])

    return acf_lists.mapInPandas(run, "series_id string, lag int, pacf double")


# -- augmented Dickey-Fuller -----------------------------------------------------------

# MacKinnon (1994, 2010) response-surface coefficients for the test with a constant, one variable.
TAU_MAX_C = 2.74
TAU_MIN_C = -18.83
TAU_STAR_C = -1.61
TAU_C_SMALLP = [2.1659, 1.4412, 0.038269]
TAU_C_LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]


def mackinnon_p(stat: float) -> float:
    if stat > TAU_MAX_C:
        return 1.0
    if stat < TAU_MIN_C:
        return 0.0
    coef = TAU_C_SMALLP if stat <= TAU_STAR_C else TAU_C_LARGEP
    z = sum(c * stat ** i for i, c in enumerate(coef))
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def _ols(yv, X):
    beta, *_ = np.linalg.lstsq(X, yv, rcond=None)
    resid = yv - X @ beta
    return beta, resid


def adf(y: np.ndarray, maxlag: int | None = None):
    """ADF statistic, p-value, used lag and observations; constant term, lag chosen by AIC."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if maxlag is None:
        maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = max(0, min(maxlag, n // 2 - 3))
    dy = np.diff(y)

    def design(lag, nobs):
        rows = np.arange(len(dy) - nobs, len(dy))
        cols = [np.ones(nobs), y[rows]]
        cols += [dy[rows - k] for k in range(1, lag + 1)]
        return dy[rows], np.column_stack(cols)

    nobs = len(dy) - maxlag
    if nobs < 4:
        return None
    best, best_aic = 0, np.inf
    for lag in range(maxlag + 1):
        yv, X = design(lag, nobs)
        _, res = _ols(yv, X)
        ssr = float(res @ res)
        if ssr <= 0:
            continue
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
        aic = -2 * llf + 2 * X.shape[1]
        if aic < best_aic:
            best, best_aic = lag, aic
    nobs = len(dy) - best
    yv, X = design(best, nobs)
    beta, res = _ols(yv, X)
    dof = nobs - X.shape[1]
    if dof <= 0:
        return None
    sigma2 = float(res @ res) / dof
    try:
        cov = sigma2 * np.linalg.inv(X.T @ X)
    except np.linalg.LinAlgError:
        return None
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = beta[1] / se if se and se == se else float("nan")
    return stat, (mackinnon_p(stat) if stat == stat else None), best, nobs


def adf_tests(panel: DataFrame) -> DataFrame:
    def run(batches):
        for pdf in batches:
            rows = []
            for sid, y in zip(pdf["series_id"], pdf["train_values"]):
                r = adf(np.asarray(y, dtype=float)) if len(y) >= 8 else None
                rows.append((sid,) + (r if r else (None, None, None, None)))
            yield pd.DataFrame(rows, columns=["series_id", "adf_stat", "p_value", "used_lag", "nobs"])

    return panel.select("series_id", "train_values").mapInPandas(
        run, "series_id string, adf_stat double, p_value double, used_lag int, nobs int")


# -- ARIMA by Hannan-Rissanen regressions ---------------------------------------------

def arima_fit_forecast(y: np.ndarray, p: int, d: int, q: int, h: int):
    """Fit ARIMA(p, d, q) by two-stage least squares and forecast h steps in levels.

    Stage one fits a long autoregression to estimate the innovations; stage two
    regresses the (differenced) series on a constant, its p lags and q lagged
    innovations. Forecasts set future innovations to 0 and undo the differencing.
    """
    z = np.asarray(y, dtype=float)
    for _ in range(d):
        z = np.diff(z)
    n = len(z)
    long_p = max(p + q, int(round(math.log(max(n, 2)) ** 2)) if q else p)
    long_p = min(long_p, max(1, n // 3))
    if n <= long_p + p + q + 2:
        return None
    X = np.column_stack([np.ones(n - long_p)] + [z[long_p - k:n - k] for k in range(1, long_p + 1)])
    b, _ = _ols(z[long_p:], X)
    eps = np.zeros(n)
    eps[long_p:] = z[long_p:] - X @ b
    start = long_p + max(p, q)
    if n - start < p + q + 2:
        return None
    cols = [np.ones(n - start)] + [z[start - k:n - k] for k in range(1, p + 1)] + \
           [eps[start - k:n - k] for k in range(1, q + 1)]
    beta, res = _ols(z[start:], np.column_stack(cols))
    eps2 = np.zeros(n)
    eps2[start:] = res
    c, ar, ma = beta[0], beta[1:1 + p], beta[1 + p:]
    zz, ee = list(z), list(eps2)
    for _ in range(h):
        v = c + sum(ar[k] * zz[-1 - k] for k in range(p)) + sum(ma[k] * ee[-1 - k] for k in range(q))
        zz.append(v)
        ee.append(0.0)
    fc = np.array(zz[n:])
    levels = np.asarray(y, dtype=float)
    for level in range(d, 0, -1):
        base = np.diff(levels, n=level - 1) if level > 1 else levels
        fc = base[-1] + np.cumsum(fc)
    return ar.tolist(), ma.tolist(), float(c), fc.tolist()


def arima_forecasts(panel: DataFrame, orders: dict | None = None) -> DataFrame:
    orders = orders or ARIMA_ORDERS

    def run(batches):
        for pdf in batches:
            rows = []
            for sid, fq, y, test in zip(pdf["series_id"], pdf["frequency"], pdf["train_values"],
                                        pdf["test_values"]):
                p, d, q = orders.get(fq, (1, 0, 0))
                r = arima_fit_forecast(np.asarray(y, dtype=float), p, d, q, len(test))
                if r is None:
                    rows.append((sid, fq, None, None, None, None))
                else:
                    rows.append((sid, fq, r[0], r[1], r[2], [max(0.0, v) for v in r[3]]))
            yield pd.DataFrame(rows, columns=["series_id", "frequency", "ar", "ma", "constant", "forecast"])

    return panel.select("series_id", "frequency", "train_values", "test_values").mapInPandas(
        run, "series_id string, frequency string, ar array<double>, ma array<double>, constant double, "
             "forecast array<double>")


# -- Gaussian process with a spectral-mixture kernel ----------------------------------

def toeplitz_solve(first: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``T x = right`` for the symmetric positive definite Toeplitz matrix with this first column.

    Levinson's recursion finds the first column of the inverse, in time with the
    square of the length. By the formula of Gohberg and Semencul, that column
    gives the product of the inverse with anything by Fourier transforms. The
    matrix is never held.
    """
    n = len(first)
    forward, column = np.zeros(n), first[::-1].copy()
    forward[0] = 1 / first[0]
    for k in range(1, n):
        error = column[n - 1 - k:n - 1] @ forward[:k]
        grown = forward[:k + 1]
        forward[:k + 1] = (grown - error * grown[::-1]) / (1 - error * error)
    size = 1 << (2 * n - 1).bit_length()
    spectrum = lambda v: np.fft.rfft(v, size, axis=0)[:, None]
    back = lambda v: np.fft.irfft(v, size, axis=0)[:n]
    lower, upper = spectrum(forward), spectrum(np.append(0.0, forward[:0:-1]))
    whole = spectrum(np.concatenate([first, np.zeros(size - 2 * n + 1), first[:0:-1]]))

    def inverse(v: np.ndarray) -> np.ndarray:
        v = np.fft.rfft(v, size, axis=0)
        parts = [side * np.fft.rfft(back(side.conj() * v), size, axis=0) for side in (lower, upper)]
        return back(parts[0] - parts[1]) / forward[0]

    x = inverse(right)
    for _ in range(2):  # what rounding has left
        x += inverse(right - back(whole * np.fft.rfft(x, size, axis=0)))
    return x


def _mixture_terms(tau: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each component's covariance at the lags ``tau``, and its derivatives by log weight, log mean and log variance."""
    weight, mean, variance = np.exp(theta)[:, :, None]
    decay = weight * np.exp(-2 * np.pi**2 * tau**2 * variance)
    angle = 2 * np.pi * tau * mean
    terms = decay * np.cos(angle)
    return terms, np.stack([terms, -decay * np.sin(angle) * angle, -2 * np.pi**2 * tau**2 * variance * terms])


def fit_spectral_mixture(z: np.ndarray, period: int, mixtures: int, steps: int,
                         rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Log weights, means and variances of the kernel's components, and the noise variance.

    Minimises the Whittle likelihood of the periodogram against its exact
    expectation for a series of this length, so all values count and a step
    costs no more than a few Fourier transforms.
    """
    n = len(z)
    tau = np.arange(n) / n
    power = np.abs(np.fft.rfft(z))[1:] ** 2 / n
    expected = lambda k: 2 * np.fft.rfft((1 - tau) * k).real[..., 1:] - k[..., :1]
    cycles = [n / period if period > 1 else 1.0, 1.0, n / 8, n / 3, *range(6, mixtures + 2)][:mixtures]
    theta = np.append(np.log([np.full(mixtures, 1 / mixtures), cycles, np.ones(mixtures)]).ravel(), np.log(0.1))
    best, least = theta, np.inf
    drift, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        terms, slopes = _mixture_terms(tau, theta[:-1].reshape(3, -1))
        noise = np.exp(theta[-1])
        density = np.maximum(expected(terms.sum(0)) + noise, 1e-12)
        loss = (np.log(density) + power / density).sum()
        if loss < least:
            best, least = theta, loss
        pull = (1 - power / density) / density
        gradient = np.append((expected(slopes) @ pull).ravel(), noise * pull.sum())
        drift, spread = 0.9 * drift + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        theta = theta - rate * drift / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        theta[-1] = max(theta[-1], np.log(1e-4))
    return best[:-1].reshape(3, -1), float(np.exp(best[-1]))


def gp_fit_forecast(y: np.ndarray, h: int, period: int, mixtures: int = 4, steps: int = 100):
    """Forecast mean and 95% band of the next ``h`` values, from all values of the series.

    None for a series with fewer than four values.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 4:
        return None
    loc, scale = y.mean(), y.std() or 1.0
    z = (y - loc) / scale
    theta, noise = fit_spectral_mixture(z, period, mixtures, steps)
    kernel = _mixture_terms(np.arange(n + h) / n, theta)[0].sum(0)
    across = kernel[n + np.arange(h)[:, None] - np.arange(n)]
    first = kernel[:n].copy()
    first[0] += noise + 1e-6
    solved = toeplitz_solve(first, np.column_stack([z, across.T]))
    mean = across @ solved[:, 0]
    sd = np.sqrt(np.maximum(kernel[0] + noise - (across * solved[:, 1:].T).sum(1), 1e-12))
    return tuple((loc + scale * part).tolist() for part in (mean, mean - 1.96 * sd, mean + 1.96 * sd))


def gp_forecasts(panel: DataFrame, mixtures: int = 4, steps: int = 100) -> DataFrame:
    def run(batches):
        for pdf in batches:
            rows = []
            for sid, fq, y, test in zip(pdf["series_id"], pdf["frequency"], pdf["train_values"], pdf["test_values"]):
                m, _ = PRESETS.get(fq, (1, len(test)))
                r = gp_fit_forecast(np.asarray(y, dtype=float), len(test), m, mixtures, steps)
                rows.append((sid, fq) + (r if r else (None, None, None)))
            yield pd.DataFrame(rows, columns=["series_id", "frequency", "mean", "lower", "upper"])

    # Long series take much longer and often lie together, so rows are spread evenly.
    tasks = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return panel.select("series_id", "frequency", "train_values", "test_values").repartition(tasks, "series_id").mapInPandas(
        run, "series_id string, frequency string, mean array<double>, lower array<double>, upper array<double>")
