"""Station traffic: hourly departures and arrivals per station, and daily weather.

The hourly table arrives already counted: ``(station_id, trip_date, start_hour,
departures, arrivals, loaded_at)``. Exact repeated deliveries count once. A NULL
arrivals value adds nothing to a sum. Business days follow the federal calendar
rules in :mod:`lodestar.functions.dates`, evaluated per row (no calendar join).

All aggregations are two-level ``groupBy`` stages, so Spark combines on the map
side before shuffling; a station that carries a third of all rows costs one
partial aggregate per input partition, not one giant task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.dates import date_only, is_business_day
from lodestar.operators.stats import pearson_pairs

RUSH_PERIODS = {"morning": (7, 9), "evening": (17, 19)}

# Raw daily-summary columns and the names they get after cleaning, in order.
WEATHER_MEASURES = [
    ("daily_max_temp", "max_temp"), ("daily_min_temp", "min_temp"),
    ("daily_avg_temp", "avg_temp"), ("daily_precip", "precip"),
    ("daily_snowfall", "snowfall"), ("daily_snow_depth", "snow_depth"),
    ("daily_avg_wind_speed", "avg_wind_speed"), ("daily_peak_wind_speed", "peak_wind_speed"),
]
WEATHER_COLUMNS = [c for _, c in WEATHER_MEASURES]


def distinct_hours(hours: DataFrame) -> DataFrame:
    """Drop exact repeated deliveries (every column equal).

    Rows are hash-partitioned on (station_id, trip_date) first: copies share
    those values, so removing them needs no further exchange, and the per-day
    aggregations that follow reuse the same partitioning. Spreading by date
    also keeps a station with a third of all rows over many tasks.
    """
    return hours.repartition("station_id", "trip_date").dropDuplicates()


def _arrivals_sum():
    return F.coalesce(F.sum("arrivals"), F.lit(0))


def rush_hour_flow(hours: DataFrame, periods: dict | None = None) -> DataFrame:
    """Average rush-hour departures, arrivals and net flow per station on business days.

    Per station, period and day the counts are summed; the day sums are averaged
    over the days that have rows in that period and divided by the period's hour
    count. ``net = arrivals - departures``.
    """
    periods = periods or RUSH_PERIODS
    in_any = None
    label = None
    for name, (lo, hi) in periods.items():
        cond = F.col("start_hour").between(lo, hi)
        in_any = cond if in_any is None else (in_any | cond)
        label = (F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name)))
    width = None
    for name, (lo, hi) in periods.items():
        cond = F.col("period") == name
        width = (F.when(cond, F.lit(float(hi - lo + 1))) if width is None
                 else width.when(cond, F.lit(float(hi - lo + 1))))
    h = (distinct_hours(hours)
         .where(in_any)
         .where(is_business_day("trip_date"))
         .withColumn("period", label))
    daily = h.groupBy("station_id", "period", "trip_date").agg(
        F.sum("departures").alias("d"), _arrivals_sum().alias("a"))
    out = daily.groupBy("station_id", "period").agg(F.avg("d").alias("d"), F.avg("a").alias("a"))
    return out.select(
        "station_id", "period",
        (F.col("d") / width).alias("departures"),
        (F.col("a") / width).alias("arrivals"),
        ((F.col("a") - F.col("d")) / width).alias("net"))


def hourly_profile(hours: DataFrame, n_days: int = 365) -> DataFrame:
    """Per station and hour of day, traffic divided by a fixed day count; total and net."""
    h = distinct_hours(hours)
    out = h.groupBy("station_id", "start_hour").agg(
        (F.sum("departures") / F.lit(float(n_days))).alias("departures"),
        (_arrivals_sum() / F.lit(float(n_days))).alias("arrivals"))
    return out.select("station_id", "start_hour", "departures", "arrivals",
                      (F.col("departures") + F.col("arrivals")).alias("total"),
                      (F.col("arrivals") - F.col("departures")).alias("net"))


def day_type_profile(hours: DataFrame) -> DataFrame:
    """Per station, day type and hour, the mean of the rows present; total and net."""
    h = distinct_hours(hours).withColumn(
        "day_type", F.when(is_business_day("trip_date"), "business").otherwise("non_business"))
    out = h.groupBy("station_id", "day_type", "start_hour").agg(
        F.avg("departures").alias("departures"), F.avg("arrivals").alias("arrivals"))
    return out.select("station_id", "day_type", "start_hour", "departures", "arrivals",
                      (F.col("departures") + F.col("arrivals")).alias("total"),
                      (F.col("arrivals") - F.col("departures")).alias("net"))


def top_stations(hours: DataFrame, k: int = 10, measure: str = "departures") -> DataFrame:
    """The k stations with the largest total of ``measure``; ties by smaller station id."""
    if measure not in ("departures", "arrivals"):
        raise ValueError("measure must be 'departures' or 'arrivals'")
    totals = distinct_hours(hours).groupBy("station_id").agg(
        F.coalesce(F.sum(measure), F.lit(0)).alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("station_id")).limit(k)
    # The k-row result is ranked in a single small window.
    w = Window.orderBy(F.desc("total"), F.asc("station_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station_id",
                      F.col("total").cast("bigint").alias("total"))


def daily_station_traffic(hours: DataFrame) -> DataFrame:
    """Per station and day: summed departures and arrivals (NULL when every arrivals value is NULL)."""
    return distinct_hours(hours).groupBy("station_id", "trip_date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))


def latest_loads(hours: DataFrame) -> DataFrame:
    """One row per station hour: the latest load, then the most departures, then arrivals (NULL lowest).

    ``max`` over a struct keeps the winning row in one aggregation with a map-side
    combine, instead of a sort-based window.
    """
    best = F.max(F.struct(
        F.col("loaded_at"), F.col("departures"), F.col("arrivals").isNotNull().alias("has_arr"),
        F.col("arrivals")))
    return (hours.groupBy("station_id", "trip_date", "start_hour").agg(best.alias("b"))
            .select("station_id", "trip_date", "start_hour", F.col("b.departures").alias("departures"),
                    F.col("b.arrivals").alias("arrivals"), F.col("b.loaded_at").alias("loaded_at")))


def clean_daily_weather(raw: DataFrame) -> DataFrame:
    """Daily weather from raw reports.

    Keeps daily summaries ('SOD'), dated by the date part of the report time.
    Every date from the first to the last summary gets a row, an absent date
    copying the date before. Then each measure's NULLs take the latest earlier
    value (leading NULLs stay), the trace marker 'T' becomes 0, and values are
    read as numbers.

    The daily table has one row per calendar day, so its size is bounded by the
    date span, not by the report volume; the date-ordered windows below run
    over that small table after the large hourly reports have been filtered out
    at the scan.
    """
    daily = (raw.where(F.col("report_type") == "SOD")
             .select(date_only("report_time").alias("report_date"),
                     *[F.col(src).alias(dst) for src, dst in WEATHER_MEASURES]))
    # Several summaries on one date: keep the one with the most filled cells, then the greatest values.
    filled = sum(F.col(c).isNotNull().cast("int") for c in WEATHER_COLUMNS)
    daily = (daily.groupBy("report_date")
             .agg(F.max(F.struct(filled.alias("_f"), *WEATHER_COLUMNS)).alias("s"))
             .select("report_date", *[F.col(f"s.{c}").alias(c) for c in WEATHER_COLUMNS]))
    order = Window.orderBy("report_date")
    nxt = F.lead("report_date").over(order)
    filled_days = (daily.withColumn("_next", nxt)
                   .withColumn("report_date", F.explode(F.sequence(
                       F.col("report_date"),
                       F.coalesce(F.date_sub(F.col("_next"), 1), F.col("report_date")))))
                   .drop("_next"))
    ffill = order.rowsBetween(Window.unboundedPreceding, 0)
    cols = []
    for c in WEATHER_COLUMNS:
        v = F.last(F.col(c), ignorenulls=True).over(ffill)
        v = F.when(F.trim(v) == "T", F.lit("0")).otherwise(v)
        cols.append(v.try_cast("double").alias(c))
    return filled_days.select("report_date", *cols)


def traffic_vs_weather(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Log daily traffic per station on business days, beside rain, snowfall and snow depth."""
    day = (daily_station_traffic(hours).where(is_business_day("trip_date"))
           .select("station_id", "trip_date",
                   (F.col("departures") + F.coalesce(F.col("arrivals"), F.lit(0))).alias("traffic")))
    w = weather.select(F.col("report_date").alias("trip_date"), "precip", "snowfall", "snow_depth")
    # One weather row per calendar day: a bounded side, broadcast to the fact rows.
    out = day.join(F.broadcast(w), "trip_date", "left")
    return out.select("station_id", "trip_date",
                      F.when(F.col("traffic") > 0, F.log(F.col("traffic").cast("double"))).alias("log_traffic"),
                      "precip", "snowfall", "snow_depth")


def demand_correlation(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Pearson r among daily total departures, the non-business flag and the weather measures."""
    daily = distinct_hours(hours).groupBy("trip_date").agg(
        F.sum("departures").cast("double").alias("departures"))
    w = weather.withColumnRenamed("report_date", "trip_date")
    obs = (daily.join(F.broadcast(w), "trip_date", "inner")
           .withColumn("non_business", (~is_business_day("trip_date")).cast("double")))
    cols = ["departures", "non_business"] + WEATHER_COLUMNS
    return pearson_pairs(obs, cols, diagonal=False, names=("var_a", "var_b"))


def station_daily_features(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily traffic per station with the business-day flag and that day's weather."""
    day = daily_station_traffic(hours).withColumn("business_day", is_business_day("trip_date"))
    w = weather.withColumnRenamed("report_date", "trip_date")
    out = day.join(F.broadcast(w), "trip_date", "left")
    return out.select("station_id", "trip_date", "departures", "arrivals", "business_day",
                      *WEATHER_COLUMNS)


def rebalancing_need(hours: DataFrame) -> DataFrame:
    """How far each station's balance of arrivals and departures falls and rises within a day."""
    day = Window.partitionBy("station_id", "trip_date").orderBy("start_hour")
    gain = F.coalesce("arrivals", F.lit(0)) - F.coalesce("departures", F.lit(0))
    balance = latest_loads(hours).select("station_id", "trip_date", "start_hour", F.sum(gain).over(day).alias("balance"))
    return balance.groupBy("station_id", "trip_date").agg(
        F.greatest(F.lit(0), -F.min("balance")).cast("bigint").alias("bikes_needed"),
        F.greatest(F.lit(0), F.max("balance")).cast("bigint").alias("docks_needed"),
        F.max_by("balance", "start_hour").alias("net"))
