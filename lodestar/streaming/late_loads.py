"""Daily station totals that stay right while hourly counts arrive late.

Each micro-batch is stored by month, under its batch number, and the totals of the
months that it touches are computed anew from the stored rows. A batch that is
replayed after a failure thus replaces itself, and neither the order of the rows
nor the way they are cut into batches changes a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import run_dir
from lodestar.sources.sinks import write_partitioned
from lodestar.sources.tables import SCHEMAS, table_path

STORED = SCHEMAS["station_hours"] + ", month date, batch bigint"
TOTALS = "station_id bigint, trip_date date, published_total bigint, final_total bigint, month date"


def daily_totals(hours: DataFrame, days_open: int = 2) -> DataFrame:
    """Departures of each station and day: as published, and from all loads.

    A day's total is published at midnight, ``days_open`` days after the day began.
    Of several loads of an hour the latest counts, then the one with most departures.
    """
    load = F.struct("loaded_at", "departures")
    in_time = F.col("loaded_at") < F.date_add("trip_date", days_open).cast("timestamp")
    hourly = hours.groupBy("month", "station_id", "trip_date", "start_hour").agg(
        F.max(F.when(in_time, load)).alias("published"), F.max(load).alias("final"))
    return hourly.groupBy("station_id", "trip_date", "month").agg(
        F.sum("published.departures").alias("published_total"), F.sum("final.departures").alias("final_total"))


def keep_totals(spark: SparkSession, source: str, store: str, totals: str, checkpoint: str) -> None:
    """Take the new files of ``source`` into ``store``, bring the table ``totals`` up to date, then stop."""
    def keep(batch: DataFrame, number: int) -> None:
        rows = batch.distinct().withColumn("month", F.trunc("trip_date", "month")).withColumn("batch", F.lit(number))
        write_partitioned(rows, store, ["month", "batch"], spread_by=["station_id"], files_per_value=8)
        stored = spark.read.schema(STORED).parquet(store)
        # One row per month; as values they leave the folders of other months unread.
        touched = [r["month"] for r in stored.where(F.col("batch") == number).select("month").distinct().collect()]
        write_partitioned(daily_totals(stored.where(F.col("month").isin(touched))), totals, ["month"])

    (spark.readStream.schema(SCHEMAS["station_hours"]).parquet(source).writeStream.foreachBatch(keep)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def corrections(totals: DataFrame) -> DataFrame:
    """The days whose published total was wrong or missing."""
    return (totals.where(~F.col("published_total").eqNullSafe(F.col("final_total")))
            .select("station_id", "trip_date", "published_total", "final_total"))


def late_load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published totals that late loads corrected, over all hourly counts, read as a stream."""
    folder = run_dir(spark, "late-loads")
    # As a pattern, the path may name a single file as well as a folder.
    keep_totals(spark, table_path(data_dir, "{station_hours}"), folder + "/hours", folder + "/totals", folder + "/progress")
    return corrections(spark.read.schema(TOTALS).parquet(folder + "/totals"))


# Reference SQL (DuckDB) over views named after the tables.
LATE_LOAD_CORRECTIONS_SQL = """
WITH f AS (
  SELECT * FROM station_hours QUALIFY row_number() OVER (
    PARTITION BY station_id, trip_date, start_hour ORDER BY loaded_at DESC, departures DESC) = 1),
p AS (
  SELECT * FROM station_hours WHERE loaded_at < trip_date + INTERVAL 2 DAY QUALIFY row_number() OVER (
    PARTITION BY station_id, trip_date, start_hour ORDER BY loaded_at DESC, departures DESC) = 1),
ft AS (SELECT station_id, trip_date, CAST(sum(departures) AS BIGINT) AS final_total FROM f GROUP BY ALL),
pt AS (SELECT station_id, trip_date, CAST(sum(departures) AS BIGINT) AS published_total FROM p GROUP BY ALL)
SELECT station_id, trip_date, published_total, final_total FROM ft LEFT JOIN pt USING (station_id, trip_date)
WHERE published_total IS DISTINCT FROM final_total
"""
