"""Forecasting jobs over the series panel: preparation, diagnostics, forecasts and scores.

The seasonal naive forecast (repeat the last season of the history) is the
reference forecast that the error measures score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.values import map_values
from lodestar.operators import forecasters as fcs
from lodestar.operators import series as ser
from lodestar.operators import series_models as sm
from lodestar.operators.relational import dense_index
from lodestar.session import run_dir
from lodestar.sources.files import read_ragged_series
from lodestar.sources.sinks import write_partitioned
from lodestar.sources.tables import read_table


def _panel(spark, data_dir):
    return read_table(spark, data_dir, "series_panel")


def seasonal_naive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.naive_scores(_panel(spark, data_dir)).select("series_id", "smape", "mase")


def pinball_loss(spark: SparkSession, data_dir: str, tau: float = 0.45) -> DataFrame:
    p = ser.with_naive_errors(_panel(spark, data_dir))
    return p.select("series_id", (F.lit(2.0) * ser.array_mean(ser.pinball(F.col("e"), tau))).alias("loss"))


def weighted_quantile_loss(spark: SparkSession, data_dir: str, tau: float = 0.5) -> DataFrame:
    p = ser.with_naive_errors(_panel(spark, data_dir))
    per = p.select("category", ser.array_sum(ser.pinball(F.col("e"), tau)).alias("q"),
                   ser.array_sum(F.transform("test_values", lambda y: F.abs(y))).alias("a"))
    out = per.groupBy("category").agg(F.sum("q").alias("q"), F.sum("a").alias("a"))
    return out.select("category", F.when(F.col("a") > 0, F.lit(200.0) * F.col("q") / F.col("a")).alias("loss"))


def smooth_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    p = ser.with_naive_errors(_panel(spark, data_dir))
    return p.select("series_id", ser.array_mean(ser.smooth_l1(F.col("e"))).alias("loss"))


def score_report(per_series: DataFrame, overall: str = "Overall") -> DataFrame:
    """sMAPE pooled over points and mean MASE over series, per category and overall.

    ``per_series`` has category, sum_ae (sum of |e|/(|y|+|f|)), points and mase.
    ``rollup`` adds the overall row in the same aggregation.
    """
    agg = per_series.rollup("category").agg(
        (F.lit(200.0) * F.sum("sum_ae") / F.sum("points")).alias("smape"), F.avg("mase").alias("mase"),
        F.grouping("category").alias("g"))
    return agg.select(F.when(F.col("g") == 1, F.lit(overall)).otherwise(F.col("category")).alias("category"),
                      "smape", "mase")


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_report(ser.naive_scores(_panel(spark, data_dir)))


def pooled_mase(spark: SparkSession, data_dir: str) -> DataFrame:
    """MASE with one scale per frequency: all series laid end to end (series_id order) at lag H.

    Lag pairs inside a series are summed per series; the pairs that cross from
    one series into the next join each series to its predecessor, found by a
    distributed dense index, so the concatenation is never built in one task.
    """
    p = ser.with_naive_errors(_panel(spark, data_dir))
    z = F.concat("train_values", "test_values")
    base = p.select("series_id", "frequency", "h", z.alias("z"),
                    ser.array_sum(F.transform("e", lambda e: F.abs(e))).alias("abs_e"),
                    F.size("e").alias("points"))
    inner = F.aggregate(ser.indices(F.size("z"), F.col("h")), F.lit(0.0),
                        lambda acc, t: acc + F.abs(F.get(F.col("z"), t) - F.get(F.col("z"), t - F.col("h"))))
    base = base.select("*", inner.alias("inner_sum"),
                       F.greatest(F.size("z") - F.col("h"), F.lit(0)).alias("inner_n"),
                       F.slice("z", 1, F.col("h")).alias("head"),
                       F.slice("z", -1 * F.col("h"), F.col("h")).alias("tail"))
    idx = dense_index(base, [F.col("series_id").asc()], "pos", partition_by=["frequency"])
    prev = idx.select("frequency", (F.col("pos") + 1).alias("pos"), F.col("tail").alias("prev_tail"))
    joined = idx.join(prev, ["frequency", "pos"], "left")
    cross = F.when(F.col("prev_tail").isNotNull(), ser.array_sum(
        F.zip_with("head", "prev_tail", lambda a, b: F.abs(a - b))))
    per = joined.select("frequency", "abs_e", "points", "inner_sum", "inner_n",
                        F.coalesce(cross, F.lit(0.0)).alias("cross_sum"),
                        F.when(F.col("prev_tail").isNotNull(), F.size("head")).otherwise(0).alias("cross_n"))
    agg = per.groupBy("frequency").agg(
        F.sum("abs_e").alias("abs_e"), F.sum("points").alias("points"),
        (F.sum("inner_sum") + F.sum("cross_sum")).alias("s"), (F.sum("inner_n") + F.sum("cross_n")).alias("c"))
    scale = F.col("s") / F.col("c")
    return agg.select("frequency", F.when(scale > 0, F.lit(100.0) * (F.col("abs_e") / F.col("points")) / scale)
                      .alias("mase"))


def series_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.length_stats(_panel(spark, data_dir))


def training_panel(spark: SparkSession, train_path: str, test_path: str, series: DataFrame, path: str | None = None) -> DataFrame:
    """Build a training panel from wide series files and write it partitioned by frequency.

    The files lie in folders ``frequency=<name>``; ``series`` has the ``category``
    of each ``series_id``. A series has training, validation and test values and
    0/1 indicators of its category. The share of series that are too short is
    written beside the panel, to ``<path>_dropped``.
    """
    path = path or run_dir(spark, "training-panel")
    train = read_ragged_series(spark, train_path).withColumnRenamed("values", "train_values")
    test = read_ragged_series(spark, test_path).select("series_id", "frequency", F.col("values").alias("test_values"))
    panel = train.join(series.select("series_id", "category"), "series_id").join(test, ["series_id", "frequency"], "left")
    panel = ser.with_validation(ser.category_indicators(panel)).checkpoint()
    (panel.groupBy("frequency").agg(F.avg(F.col("train_values").isNull().cast("int")).alias("dropped_share"))
     .write.json(path + "_dropped"))
    columns = ["series_id", "frequency", "category", "indicators", "train_values", "validation_values", "test_values"]
    write_partitioned(panel.where("train_values is not null").select(columns), path, ["frequency"], spread_by=["series_id"],
                      files_per_value=int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = panel.select(columns).schema
    return spark.read.schema(schema).parquet(path).select(columns)


def chop_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length to which a frequency's series can be cut while a training window still fits; -1 if none is that long."""
    panel = _panel(spark, data_dir).where(F.col("frequency").isin(*ser.PRESETS))
    window = map_values("frequency", {name: 2 * horizon for name, (_, horizon) in ser.PRESETS.items()})
    length = F.size("train_values")
    return panel.groupBy("frequency").agg(F.coalesce(F.min(F.when(length > window, length)), F.lit(-1)).alias("length"))


def chop_series(spark: SparkSession, data_dir: str, length: int | None = None) -> DataFrame:
    return ser.chop(_panel(spark, data_dir), length)


def sliding_windows(spark: SparkSession, data_dir: str, b: int | None = None, h: int | None = None) -> DataFrame:
    return ser.sliding_windows(_panel(spark, data_dir), b, h)


def strided_windows(spark: SparkSession, data_dir: str, b: int | None = None, h: int | None = None,
                    overlap: int = 1) -> DataFrame:
    return ser.strided_windows(_panel(spark, data_dir), b, h, overlap)


def difference(spark: SparkSession, data_dir: str, lags=(48, 1)) -> DataFrame:
    return ser.difference(_panel(spark, data_dir), lags)


def acf(spark: SparkSession, data_dir: str, max_lag: int = 20) -> DataFrame:
    return ser.acf(_panel(spark, data_dir), max_lag)


def pacf(spark: SparkSession, data_dir: str, max_lag: int = 20) -> DataFrame:
    a = ser.acf(_panel(spark, data_dir), max_lag)
    lists = a.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("lag", "acf"))).alias("l"))
    return sm.pacf_from_acf(lists.select("series_id", F.transform("l", lambda s: s["acf"]).alias("acf")))


def holt_winters_states(spark: SparkSession, data_dir: str, alpha: float = sm.DEFAULT_RATE,
                        gamma: float = sm.DEFAULT_RATE) -> DataFrame:
    hw = sm.holt_winters(_panel(spark, data_dir), alpha, gamma)
    return hw.select("series_id", F.posexplode(F.arrays_zip("levels", "seasons")).alias("t", "z")).select(
        "series_id", F.col("t").cast("int"), F.col("z.levels").alias("level"), F.col("z.seasons").alias("season"))


def level_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    hw = sm.holt_winters(_panel(spark, data_dir))
    lg = F.transform("levels", lambda v: F.log(v))
    d2 = F.transform(ser.indices(F.size("levels"), 2),
                     lambda t: F.pow(F.get(F.col("lg"), t) - 2 * F.get(F.col("lg"), t - 1)
                                     + F.get(F.col("lg"), t - 2), 2))
    return hw.select("series_id", lg.alias("lg"), "levels").select(
        "series_id", F.when(F.size("levels") >= 3, ser.array_mean(d2)).alias("value"))


def _naive_for_dtw(spark, data_dir):
    return ser.with_naive_errors(_panel(spark, data_dir))


def soft_dtw(spark: SparkSession, data_dir: str, gamma: float = 0.01) -> DataFrame:
    return sm.soft_dtw_scores(_naive_for_dtw(spark, data_dir), gamma).select("series_id", "loss")


def shape_time_score(spark: SparkSession, data_dir: str, alpha: float = 0.5, gamma: float = 0.01) -> DataFrame:
    s = sm.soft_dtw_scores(_naive_for_dtw(spark, data_dir), gamma, alpha)
    return s.groupBy("frequency").agg(F.avg("score").alias("score"))


def forecast_timing(spark: SparkSession, data_dir: str, gamma: float = 0.01) -> DataFrame:
    """How many steps late (or, if negative, early) each series' seasonal naive forecast is."""
    return sm.soft_dtw_scores(_naive_for_dtw(spark, data_dir), gamma).select("series_id", "delay")


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.adf_tests(_panel(spark, data_dir))


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(p, d, q) per series with the frequency's order; forecasts of the test horizon, in levels."""
    return sm.arima_forecasts(_panel(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

_PERIOD_SQL = ("CASE frequency WHEN 'Yearly' THEN 1 WHEN 'Quarterly' THEN 4 WHEN 'Monthly' THEN 12 "
               "WHEN 'Weekly' THEN 1 WHEN 'Daily' THEN 7 WHEN 'Hourly' THEN 24 END")
_HORIZON_SQL = ("CASE frequency WHEN 'Yearly' THEN 6 WHEN 'Quarterly' THEN 8 WHEN 'Monthly' THEN 18 "
                "WHEN 'Weekly' THEN 13 WHEN 'Daily' THEN 14 WHEN 'Hourly' THEN 48 END")

# Points of the seasonal naive forecast (pts) and each series' MASE scale (sc), as CTEs.
_NAIVE_CTE_SQL = f"""
p AS (SELECT *, {_PERIOD_SQL} AS m, len(train_values) AS n FROM series_panel),
tp AS (SELECT series_id, m, unnest(train_values) AS z, generate_subscripts(train_values, 1) - 1 AS t FROM p),
sc AS (SELECT a.series_id, avg(abs(a.z - b.z)) AS scale
       FROM tp a JOIN tp b ON a.series_id = b.series_id AND b.t = a.t - a.m GROUP BY a.series_id),
raw AS (SELECT series_id, frequency, category, m, n, train_values, unnest(test_values) AS y,
               generate_subscripts(test_values, 1) - 1 AS j FROM p),
pts AS (SELECT series_id, frequency, category, y, train_values[n - m + (j % m) + 1] AS f,
               y - train_values[n - m + (j % m) + 1] AS e FROM raw)
"""

SEASONAL_NAIVE_SCORES_SQL = "WITH " + _NAIVE_CTE_SQL + """
SELECT pts.series_id,
       200 * avg(CASE WHEN abs(y) + abs(f) > 0 THEN abs(e) / (abs(y) + abs(f)) ELSE 0 END) AS smape,
       CASE WHEN any_value(scale) > 0 THEN 100 * avg(abs(e)) / any_value(scale) END AS mase
FROM pts LEFT JOIN sc ON sc.series_id = pts.series_id GROUP BY pts.series_id
"""

PINBALL_LOSS_SQL = "WITH " + _NAIVE_CTE_SQL + """
SELECT series_id, 2 * avg(greatest(0.45 * e, (0.45 - 1) * e)) AS loss FROM pts GROUP BY series_id
"""

WEIGHTED_QUANTILE_LOSS_SQL = "WITH " + _NAIVE_CTE_SQL + """
SELECT category, 200 * sum(greatest(0.5 * e, (0.5 - 1) * e)) / nullif(sum(abs(y)), 0) AS loss
FROM pts GROUP BY category
"""

SMOOTH_L1_SQL = "WITH " + _NAIVE_CTE_SQL + """
SELECT series_id, avg(CASE WHEN abs(e) < 1 THEN e * e / 2 ELSE abs(e) - 0.5 END) AS loss
FROM pts GROUP BY series_id
"""

FORECAST_REPORT_SQL = "WITH " + _NAIVE_CTE_SQL + """,
per AS (
  SELECT pts.series_id, any_value(category) AS category,
         sum(CASE WHEN abs(y) + abs(f) > 0 THEN abs(e) / (abs(y) + abs(f)) ELSE 0 END) AS sum_ae,
         count(*) AS points,
         CASE WHEN any_value(scale) > 0 THEN 100 * avg(abs(e)) / any_value(scale) END AS mase
  FROM pts LEFT JOIN sc ON sc.series_id = pts.series_id GROUP BY pts.series_id)
SELECT category, 200 * sum(sum_ae) / sum(points) AS smape, avg(mase) AS mase FROM per GROUP BY category
UNION ALL
SELECT 'Overall', 200 * sum(sum_ae) / sum(points), avg(mase) FROM per
"""

POOLED_MASE_SQL = "WITH " + _NAIVE_CTE_SQL + f""",
zc AS (
  SELECT frequency, {_HORIZON_SQL} AS h, unnest(list_concat(train_values, test_values)) AS z,
         generate_subscripts(list_concat(train_values, test_values), 1) AS k, series_id
  FROM series_panel),
zo AS (SELECT frequency, h, z, row_number() OVER (PARTITION BY frequency ORDER BY series_id, k) AS t FROM zc),
scale AS (SELECT a.frequency, avg(abs(a.z - b.z)) AS s FROM zo a JOIN zo b
          ON a.frequency = b.frequency AND b.t = a.t - a.h GROUP BY a.frequency),
err AS (SELECT frequency, avg(abs(e)) AS ae FROM pts GROUP BY frequency)
SELECT err.frequency, CASE WHEN s > 0 THEN 100 * ae / s END AS mase
FROM err JOIN scale ON scale.frequency = err.frequency
"""

CHOP_LENGTH_SQL = f"""
SELECT frequency, CAST(coalesce(min(len(train_values)) FILTER (WHERE len(train_values) > 2 * h), -1) AS INTEGER) AS length
FROM series_panel JOIN (VALUES {", ".join(f"('{name}', {horizon})" for name, (_, horizon) in ser.PRESETS.items())}) p(f, h)
  ON f = frequency
GROUP BY frequency
"""

SERIES_LENGTH_STATS_SQL = """
SELECT frequency, count(*) AS count, avg(len(train_values)) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(len(train_values)) END AS std,
       CAST(min(len(train_values)) AS DOUBLE) AS min, quantile_cont(len(train_values), 0.25) AS q25,
       quantile_cont(len(train_values), 0.5) AS q50, quantile_cont(len(train_values), 0.75) AS q75,
       CAST(max(len(train_values)) AS DOUBLE) AS max
FROM series_panel GROUP BY frequency
"""

CHOP_SERIES_SQL = """
WITH c AS (SELECT *, CASE frequency WHEN 'Yearly' THEN 25 WHEN 'Daily' THEN 200 ELSE 72 END AS l
           FROM series_panel)
SELECT series_id, frequency, train_values[len(train_values) - l + 1:] AS train_values, test_values
FROM c WHERE len(train_values) >= l
"""

SLIDING_WINDOWS_SQL = f"""
WITH p AS (SELECT series_id, train_values AS y, {_HORIZON_SQL} AS h, len(train_values) AS n FROM series_panel),
w AS (SELECT series_id, y, h, unnest(range(h, n - h)) AS i FROM p WHERE n - h > h)
SELECT series_id, CAST(i AS INTEGER) AS i, y[i - h + 1:i] AS inputs, y[i + 1:i + h] AS targets FROM w
"""

DIFFERENCE_SQL = """
WITH pts AS (SELECT series_id, unnest(train_values) AS y, generate_subscripts(train_values, 1) - 1 AS t
             FROM series_panel),
d1 AS (SELECT a.series_id, a.t, a.y - b.y AS z FROM pts a JOIN pts b ON a.series_id = b.series_id AND b.t = a.t - 48)
SELECT a.series_id, CAST(a.t AS INTEGER) AS t, a.z - b.z AS value
FROM d1 a JOIN d1 b ON a.series_id = b.series_id AND b.t = a.t - 1
"""

ACF_SQL = """
WITH pts AS (SELECT series_id, unnest(train_values) AS y, generate_subscripts(train_values, 1) - 1 AS t,
                    len(train_values) AS n FROM series_panel),
mu AS (SELECT series_id, avg(y) AS mu, sum(y * y) - count(*) * avg(y) * avg(y) AS ss0 FROM pts GROUP BY series_id),
c AS (SELECT p.series_id, p.y - mu.mu AS d, p.t, p.n FROM pts p JOIN mu ON mu.series_id = p.series_id),
lags AS (SELECT series_id, n, unnest(range(1, least(20, n - 1) + 1)) AS lag FROM (SELECT DISTINCT series_id, n FROM pts)),
num AS (SELECT l.series_id, l.lag, sum(a.d * b.d) AS num FROM lags l
        JOIN c a ON a.series_id = l.series_id JOIN c b ON b.series_id = l.series_id AND b.t = a.t + l.lag
        GROUP BY l.series_id, l.lag),
den AS (SELECT series_id, sum(d * d) AS den FROM c GROUP BY series_id)
SELECT num.series_id, CAST(num.lag AS INTEGER) AS lag, CASE WHEN den > 0 THEN num / den END AS acf
FROM num JOIN den ON den.series_id = num.series_id
"""


# -- model forecasts and their report ---------------------------------------------

def _scored_forecasts(fc: DataFrame) -> DataFrame:
    """Per series: sum of |e|/(|y|+|f|), points and MASE of a forecast column against test_values."""
    f = F.slice("forecast", 1, F.size("test_values"))
    ae = F.zip_with("test_values", f, ser.abs_pct)
    m = ser.period()
    scale = ser.mase_scale(F.col("train_values"), m)
    mean_abs = ser.array_mean(F.zip_with("test_values", f, lambda y, g: F.abs(y - g)))
    return fc.where(F.col("forecast").isNotNull()).select(
        "series_id", "frequency", "category",
        ser.array_sum(ae).alias("sum_ae"), F.size("test_values").alias("points"),
        F.when(scale > 0, F.lit(100.0) * mean_abs / scale).alias("mase"))


def basis_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend-then-Fourier block forecast of each series' horizon, with its sMAPE against the test values."""
    fc = fcs.basis_forecast(_panel(spark, data_dir))
    f = F.slice("forecast", 1, F.size("test_values"))
    return fc.select("series_id", "frequency", "forecast",
                     (F.lit(200.0) * ser.array_mean(F.zip_with("test_values", f, ser.abs_pct))).alias("smape"))


def hybrid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fcs.hybrid_forecast(_panel(spark, data_dir)).select("series_id", "frequency", "category", "forecast")


def forecast_panel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """sMAPE and MASE per category and overall of the hybrid forecasts against the test values."""
    return score_report(_scored_forecasts(fcs.hybrid_forecast(_panel(spark, data_dir))))


def gp_forecast(spark: SparkSession, data_dir: str, mixtures: int = 4, steps: int = 100) -> DataFrame:
    """Spectral-mixture Gaussian-process forecast per series: mean and 95% band over the horizon."""
    return sm.gp_forecasts(_panel(spark, data_dir), mixtures, steps)
