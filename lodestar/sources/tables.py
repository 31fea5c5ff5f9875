"""The raw tables, read with declared schemas.

Declaring the schema keeps a job from depending on what a writer happened to
infer, and lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables (Spark DDL).
SCHEMAS = {
    "station_hours": "station_id bigint, trip_date date, start_hour int, departures bigint, "
                     "arrivals bigint, loaded_at timestamp_ntz",
    "weather_raw": "report_time string, report_type string, daily_max_temp string, "
                   "daily_min_temp string, daily_avg_temp string, daily_precip string, "
                   "daily_snowfall string, daily_snow_depth string, daily_avg_wind_speed string, "
                   "daily_peak_wind_speed string, hourly_temp string, hourly_precip string",
    "applications": "sk_id_curr bigint, target int, code_gender string, flag_own_car string, "
                    "flag_own_realty string, cnt_children int, amt_income_total double, "
                    "amt_credit double, amt_annuity double, amt_goods_price double, "
                    "name_type_suite string, name_income_type string, name_education_type string, "
                    "occupation_type string, organization_type string, days_birth int, "
                    "days_employed int, own_car_age double, flag_mobil int, flag_work_phone int, "
                    "reg_city_not_work_city int, hour_appr_process_start int, ext_source_1 double, "
                    "ext_source_2 double, ext_source_3 double, apartments_avg double, "
                    "apartments_medi double, apartments_mode double, emergencystate_mode string",
    "bureau": "sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string, "
              "days_credit int, credit_day_overdue int, days_credit_enddate double, "
              "amt_credit_max_overdue double, amt_credit_sum double, amt_credit_sum_debt double, "
              "amt_credit_sum_limit double, credit_type string",
    "bureau_balance": "sk_id_bureau bigint, months_balance int, status string",
    "installments": "sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double, "
                    "num_instalment_number int, days_instalment double, days_entry_payment double, "
                    "amt_instalment double, amt_payment double",
    "tracks": "spotify_id string, title string, artist string, popularity int, is_explicit boolean, "
              "mode int, acousticness double, danceability double, energy double, "
              "instrumentalness double, liveness double, loudness double, speechiness double, "
              "tempo double, valence double, on_chart boolean",
    "lyrics": "track_name string, artist_name string, lyrics string",
    "plays": "user_id string, track_id string, play_count bigint, split string, "
             "logged_at timestamp_ntz",
    "track_genres": "track_id string, genre string",
    "papers": "paper_id string, title string, abstract string, publish_time string, source string, "
              "body_text array<struct<section: string, text: string>>",
    "qa_annotations": "batch string, question string, context string, answer string, "
                      "answer_start string, is_impossible boolean",
    "series_panel": "series_id string, frequency string, category string, "
                    "train_values array<double>, test_values array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
