"""Station traffic jobs: rush-hour flow, hourly and day-type profiles, weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import traffic as ops
from lodestar.sources.sinks import job_table_path, path_exists, write_partitioned
from lodestar.sources.tables import SCHEMAS, read_table


def _hours(spark, data_dir):
    return read_table(spark, data_dir, "station_hours")


def clean_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_daily_weather(read_table(spark, data_dir, "weather_raw"))


def rush_hour_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rush_hour_flow(_hours(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str, n_days: int = 365) -> DataFrame:
    return ops.hourly_profile(_hours(spark, data_dir), n_days)


def day_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.day_type_profile(_hours(spark, data_dir))


def top_stations(spark: SparkSession, data_dir: str, k: int = 10,
                 measure: str = "departures") -> DataFrame:
    return ops.top_stations(_hours(spark, data_dir), k, measure)


def traffic_vs_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.traffic_vs_weather(_hours(spark, data_dir), clean_daily_weather(spark, data_dir))


def demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.demand_correlation(_hours(spark, data_dir), clean_daily_weather(spark, data_dir))


FEATURES_SCHEMA = ("station_id bigint, departures bigint, arrivals bigint, business_day boolean, "
                   + ", ".join(f"{c} double" for c in ops.WEATHER_COLUMNS) + ", trip_date date")
FEATURE_COLUMNS = ["station_id", "trip_date", "departures", "arrivals", "business_day",
                   *ops.WEATHER_COLUMNS]


def write_station_daily_features(spark: SparkSession, data_dir: str, path: str) -> None:
    """Build the daily station features and write them partitioned by trip_date."""
    feats = ops.station_daily_features(_hours(spark, data_dir), clean_daily_weather(spark, data_dir))
    write_partitioned(feats, path, ["trip_date"])


def read_station_daily_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURES_SCHEMA).parquet(path).select(*FEATURE_COLUMNS)


def station_daily_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the daily station feature table (partitioned by trip_date) and return it.

    The table lives in the shared folder under a key of the input, so a rerun
    over the same input rewrites the same partitions.
    """
    path = path or job_table_path(spark, "station_daily_features", data_dir)
    write_station_daily_features(spark, data_dir, path)
    return read_station_daily_features(spark, path)


HOURLY_SCHEMA = SCHEMAS["station_hours"]


def merge_latest_loads(spark: SparkSession, incoming: DataFrame, path: str, files_per_date: int = 8) -> None:
    """Merge hourly loads into the table at ``path`` on the station-hour key.

    Only the dates that the incoming rows touch are read back, merged (latest
    load wins) and overwritten. The merged rows are checkpointed first, which
    cuts the lineage to the partitions about to be replaced. Each touched date
    is rewritten by up to ``files_per_date`` tasks, bucketed by station, so a
    busy day does not fall to a single writer.
    """
    merged_input = incoming.select(*[c.split()[0] for c in HOURLY_SCHEMA.split(", ")])
    if path_exists(spark, path):
        existing = spark.read.schema(HOURLY_SCHEMA).parquet(path)
        touched = merged_input.select("trip_date").distinct()
        merged_input = merged_input.unionByName(existing.join(touched, "trip_date", "left_semi"))
    merged = ops.latest_loads(merged_input).checkpoint(eager=True)
    write_partitioned(merged, path, ["trip_date"], spread_by=["station_id"], files_per_value=files_per_date)


def read_latest_loads(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(HOURLY_SCHEMA).parquet(path)
            .select("station_id", "trip_date", "start_hour", "departures", "arrivals", "loaded_at"))


def station_hourly_dedup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Hourly counts with repeated deliveries removed (latest load per station hour), merged into a table."""
    path = path or job_table_path(spark, "station_hourly_dedup", data_dir)
    merge_latest_loads(spark, _hours(spark, data_dir), path)
    return read_latest_loads(spark, path)


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at the start of a day to get through it."""
    return ops.rebalancing_need(_hours(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

# Observed US federal holidays for the years 1970-2100, as a CTE named holidays(hday).
HOLIDAYS_CTE_SQL = """
hol_years AS (SELECT unnest(generate_series(1970, 2100)) AS y),
hol_fixed AS (
  SELECT make_date(y, m, d) AS dt FROM hol_years,
         (VALUES (1, 1), (6, 19), (7, 4), (11, 11), (12, 25)) v(m, d)
  WHERE m <> 6 OR y >= 2021),
hol_nth AS (
  SELECT y, m, wd, n, make_date(y, m, 1) AS f FROM hol_years,
         (VALUES (1, 1, 3), (2, 1, 3), (9, 1, 1), (10, 1, 2), (11, 4, 4)) v(m, wd, n)
  WHERE m <> 1 OR y >= 1986),
holidays AS (
  SELECT CAST(CASE dayofweek(dt) WHEN 6 THEN dt - 1 WHEN 0 THEN dt + 1 ELSE dt END AS DATE) AS hday
  FROM hol_fixed
  UNION ALL
  SELECT CAST(f + CAST((wd - isodow(f) + 7) % 7 + 7 * (n - 1) AS INTEGER) AS DATE) FROM hol_nth
  UNION ALL
  SELECT CAST(make_date(y, 5, 31) - CAST((isodow(make_date(y, 5, 31)) + 6) % 7 AS INTEGER) AS DATE)
  FROM hol_years)
"""

RUSH_HOUR_FLOW_SQL = "WITH " + HOLIDAYS_CTE_SQL + """,
h AS (SELECT DISTINCT * FROM station_hours),
r AS (
  SELECT station_id, trip_date, departures, arrivals,
         CASE WHEN start_hour BETWEEN 7 AND 9 THEN 'morning' ELSE 'evening' END AS period
  FROM h
  WHERE (start_hour BETWEEN 7 AND 9 OR start_hour BETWEEN 17 AND 19)
    AND dayofweek(trip_date) NOT IN (0, 6)
    AND trip_date NOT IN (SELECT hday FROM holidays)),
d AS (
  SELECT station_id, period, trip_date, sum(departures) AS d, coalesce(sum(arrivals), 0) AS a
  FROM r GROUP BY station_id, period, trip_date)
SELECT station_id, period, avg(d) / 3.0 AS departures, avg(a) / 3.0 AS arrivals,
       (avg(a) - avg(d)) / 3.0 AS net
FROM d GROUP BY station_id, period
"""

HOURLY_PROFILE_SQL = """
WITH h AS (SELECT DISTINCT * FROM station_hours)
SELECT station_id, start_hour, sum(departures) / 365.0 AS departures,
       coalesce(sum(arrivals), 0) / 365.0 AS arrivals,
       (sum(departures) + coalesce(sum(arrivals), 0)) / 365.0 AS total,
       (coalesce(sum(arrivals), 0) - sum(departures)) / 365.0 AS net
FROM h GROUP BY station_id, start_hour
"""

DAY_TYPE_PROFILE_SQL = "WITH " + HOLIDAYS_CTE_SQL + """,
h AS (
  SELECT DISTINCT * FROM station_hours),
t AS (
  SELECT *, CASE WHEN dayofweek(trip_date) IN (0, 6) OR trip_date IN (SELECT hday FROM holidays)
                 THEN 'non_business' ELSE 'business' END AS day_type
  FROM h)
SELECT station_id, day_type, start_hour, avg(departures) AS departures, avg(arrivals) AS arrivals,
       avg(departures) + avg(arrivals) AS total, avg(arrivals) - avg(departures) AS net
FROM t GROUP BY station_id, day_type, start_hour
"""

TOP_STATIONS_SQL = """
WITH t AS (
  SELECT station_id, CAST(sum(departures) AS BIGINT) AS total
  FROM (SELECT DISTINCT * FROM station_hours) GROUP BY station_id)
SELECT CAST(row_number() OVER (ORDER BY total DESC, station_id) AS INTEGER) AS rank, station_id, total
FROM t ORDER BY total DESC, station_id LIMIT 10
"""

# Daily weather from the raw reports, as CTEs ending in weather(report_date, ...).
CLEAN_WEATHER_CTE_SQL = """
sod AS (
  SELECT CAST(substr(report_time, 1, 10) AS DATE) AS report_date,
         daily_max_temp AS max_temp, daily_min_temp AS min_temp, daily_avg_temp AS avg_temp,
         daily_precip AS precip, daily_snowfall AS snowfall, daily_snow_depth AS snow_depth,
         daily_avg_wind_speed AS avg_wind_speed, daily_peak_wind_speed AS peak_wind_speed
  FROM weather_raw WHERE report_type = 'SOD'
  QUALIFY row_number() OVER (
    PARTITION BY CAST(substr(report_time, 1, 10) AS DATE)
    ORDER BY (daily_max_temp IS NOT NULL)::INT + (daily_min_temp IS NOT NULL)::INT
             + (daily_avg_temp IS NOT NULL)::INT + (daily_precip IS NOT NULL)::INT
             + (daily_snowfall IS NOT NULL)::INT + (daily_snow_depth IS NOT NULL)::INT
             + (daily_avg_wind_speed IS NOT NULL)::INT + (daily_peak_wind_speed IS NOT NULL)::INT DESC,
             daily_max_temp DESC NULLS LAST, daily_min_temp DESC NULLS LAST,
             daily_avg_temp DESC NULLS LAST, daily_precip DESC NULLS LAST,
             daily_snowfall DESC NULLS LAST, daily_snow_depth DESC NULLS LAST,
             daily_avg_wind_speed DESC NULLS LAST, daily_peak_wind_speed DESC NULLS LAST) = 1),
days AS (
  SELECT CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE)
         AS report_date
  FROM sod),
filled AS (
  SELECT d.report_date, s.* EXCLUDE (report_date)
  FROM days d ASOF JOIN sod s ON d.report_date >= s.report_date),
ff AS (
  SELECT report_date,
    last_value(max_temp IGNORE NULLS) OVER w AS max_temp,
    last_value(min_temp IGNORE NULLS) OVER w AS min_temp,
    last_value(avg_temp IGNORE NULLS) OVER w AS avg_temp,
    last_value(precip IGNORE NULLS) OVER w AS precip,
    last_value(snowfall IGNORE NULLS) OVER w AS snowfall,
    last_value(snow_depth IGNORE NULLS) OVER w AS snow_depth,
    last_value(avg_wind_speed IGNORE NULLS) OVER w AS avg_wind_speed,
    last_value(peak_wind_speed IGNORE NULLS) OVER w AS peak_wind_speed
  FROM filled
  WINDOW w AS (ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
weather AS (
  SELECT report_date,
    TRY_CAST(CASE WHEN max_temp = 'T' THEN '0' ELSE max_temp END AS DOUBLE) AS max_temp,
    TRY_CAST(CASE WHEN min_temp = 'T' THEN '0' ELSE min_temp END AS DOUBLE) AS min_temp,
    TRY_CAST(CASE WHEN avg_temp = 'T' THEN '0' ELSE avg_temp END AS DOUBLE) AS avg_temp,
    TRY_CAST(CASE WHEN precip = 'T' THEN '0' ELSE precip END AS DOUBLE) AS precip,
    TRY_CAST(CASE WHEN snowfall = 'T' THEN '0' ELSE snowfall END AS DOUBLE) AS snowfall,
    TRY_CAST(CASE WHEN snow_depth = 'T' THEN '0' ELSE snow_depth END AS DOUBLE) AS snow_depth,
    TRY_CAST(CASE WHEN avg_wind_speed = 'T' THEN '0' ELSE avg_wind_speed END AS DOUBLE) AS avg_wind_speed,
    TRY_CAST(CASE WHEN peak_wind_speed = 'T' THEN '0' ELSE peak_wind_speed END AS DOUBLE) AS peak_wind_speed
  FROM ff)
"""

CLEAN_DAILY_WEATHER_SQL = "WITH " + CLEAN_WEATHER_CTE_SQL + "SELECT * FROM weather"

TRAFFIC_VS_WEATHER_SQL = "WITH " + HOLIDAYS_CTE_SQL + ", " + CLEAN_WEATHER_CTE_SQL + """,
day AS (
  SELECT station_id, trip_date, sum(departures) + coalesce(sum(arrivals), 0) AS traffic
  FROM (SELECT DISTINCT * FROM station_hours)
  WHERE dayofweek(trip_date) NOT IN (0, 6) AND trip_date NOT IN (SELECT hday FROM holidays)
  GROUP BY station_id, trip_date)
SELECT station_id, trip_date, CASE WHEN traffic > 0 THEN ln(traffic) END AS log_traffic,
       w.precip, w.snowfall, w.snow_depth
FROM day LEFT JOIN weather w ON w.report_date = day.trip_date
"""

STATION_DAILY_FEATURES_SQL = "WITH " + HOLIDAYS_CTE_SQL + ", " + CLEAN_WEATHER_CTE_SQL + """,
day AS (
  SELECT station_id, trip_date, CAST(sum(departures) AS BIGINT) AS departures,
         CAST(sum(arrivals) AS BIGINT) AS arrivals
  FROM (SELECT DISTINCT * FROM station_hours) GROUP BY station_id, trip_date)
SELECT station_id, trip_date, departures, arrivals,
       dayofweek(trip_date) NOT IN (0, 6) AND trip_date NOT IN (SELECT hday FROM holidays) AS business_day,
       w.max_temp, w.min_temp, w.avg_temp, w.precip, w.snowfall, w.snow_depth,
       w.avg_wind_speed, w.peak_wind_speed
FROM day LEFT JOIN weather w ON w.report_date = day.trip_date
"""

STATION_REBALANCING_NEED_SQL = """
WITH h AS (
  SELECT station_id, trip_date, start_hour, coalesce(arrivals, 0) - departures AS gain
  FROM station_hours QUALIFY row_number() OVER (
    PARTITION BY station_id, trip_date, start_hour
    ORDER BY loaded_at DESC, departures DESC, arrivals DESC NULLS LAST) = 1),
b AS (
  SELECT *, CAST(sum(gain) OVER (PARTITION BY station_id, trip_date ORDER BY start_hour) AS BIGINT) AS balance FROM h)
SELECT station_id, trip_date, greatest(0, -min(balance)) AS bikes_needed, greatest(0, max(balance)) AS docks_needed,
       max_by(balance, start_hour) AS net
FROM b GROUP BY ALL
"""

STATION_HOURLY_DEDUP_SQL = """
SELECT station_id, trip_date, start_hour, departures, arrivals, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, trip_date, start_hour
    ORDER BY loaded_at DESC, departures DESC, arrivals DESC NULLS LAST) AS rn
  FROM station_hours)
WHERE rn = 1
"""


_DEMAND_VARS = ["departures", "non_business", "max_temp", "min_temp", "avg_temp", "precip",
                "snowfall", "snow_depth", "avg_wind_speed", "peak_wind_speed"]


def _demand_pairs_sql() -> str:
    parts = []
    for a in _DEMAND_VARS:
        for b in _DEMAND_VARS:
            if a != b:
                parts.append(
                    f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN regr_sxx({b}, {a}) > 0 "
                    f"AND regr_syy({b}, {a}) > 0 THEN regr_sxy({b}, {a}) / "
                    f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM obs")
    return "\nUNION ALL\n".join(parts)


# Pearson r for each ordered pair of daily demand and weather variables.
DEMAND_CORRELATION_SQL = "WITH " + HOLIDAYS_CTE_SQL + ", " + CLEAN_WEATHER_CTE_SQL + """,
day AS (
  SELECT trip_date, CAST(sum(departures) AS DOUBLE) AS departures
  FROM (SELECT DISTINCT * FROM station_hours) GROUP BY trip_date),
obs AS (
  SELECT day.departures,
         CASE WHEN dayofweek(trip_date) IN (0, 6) OR trip_date IN (SELECT hday FROM holidays)
              THEN 1.0 ELSE 0.0 END AS non_business,
         w.* EXCLUDE (report_date)
  FROM day JOIN weather w ON w.report_date = day.trip_date)
""" + _demand_pairs_sql()
