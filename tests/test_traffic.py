import pytest

from lodestar.plans import traffic
from lodestar.operators import traffic as ops
from tests.oracle import assert_same

CASES = [
    (traffic.rush_hour_flow, traffic.RUSH_HOUR_FLOW_SQL),
    (traffic.hourly_profile, traffic.HOURLY_PROFILE_SQL),
    (traffic.day_type_profile, traffic.DAY_TYPE_PROFILE_SQL),
    (traffic.top_stations, traffic.TOP_STATIONS_SQL),
    (traffic.clean_daily_weather, traffic.CLEAN_DAILY_WEATHER_SQL),
    (traffic.traffic_vs_weather, traffic.TRAFFIC_VS_WEATHER_SQL),
    (traffic.demand_correlation, traffic.DEMAND_CORRELATION_SQL),
    (traffic.station_daily_features, traffic.STATION_DAILY_FEATURES_SQL),
    (traffic.station_hourly_dedup, traffic.STATION_HOURLY_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_rush_hour_small_case(spark):
    # One station in 2017; 01-02 is the observed New Year holiday, hour 10 is outside the rush.
    rows = [(1, "2017-01-02", 8, 99, 99), (1, "2017-01-03", 7, 3, 6), (1, "2017-01-03", 9, 3, 0),
            (1, "2017-01-03", 10, 50, 50), (1, "2017-01-04", 8, 12, 0)]
    df = spark.createDataFrame(rows, "station_id bigint, d string, start_hour int, departures bigint, "
                               "arrivals bigint").selectExpr(
        "station_id", "to_date(d) as trip_date", "start_hour", "departures", "arrivals",
        "timestamp_ntz'2018-01-01 00:00:00' as loaded_at")
    out = ops.rush_hour_flow(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.period == "morning"
    assert r.departures == pytest.approx(3.0) and r.arrivals == pytest.approx(1.0)
    assert r.net == pytest.approx(-2.0)


def test_weather_fill_and_trace(spark):
    raw = spark.createDataFrame(
        [("2017-01-01T23:59:00", "SOD", "0.10"), ("2017-01-02T23:59:00", "SOD", None),
         ("2017-01-03T23:59:00", "SOD", "T"), ("2017-01-04T23:59:00", "SOD", None),
         ("2017-01-04T10:00:00", "FM-15", None)],
        "report_time string, report_type string, daily_precip string")
    for src, _ in ops.WEATHER_MEASURES:
        if src not in raw.columns:
            raw = raw.selectExpr("*", f"cast(null as string) as {src}")
    out = ops.clean_daily_weather(raw).orderBy("report_date").collect()
    assert [r.precip for r in out] == [0.1, 0.1, 0.0, 0.0]
