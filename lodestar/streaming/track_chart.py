"""A weekly chart of the most played tracks, kept up to date from the play log.

Each micro-batch of new files is stored by week, under its batch number, so a
batch that is replayed after a failure replaces itself. The charts are computed
from the stored plays; repeated deliveries of a play count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.session import run_dir
from lodestar.sources.tables import SCHEMAS, table_path


def collect_plays(spark: SparkSession, source: str, store: str, checkpoint: str) -> None:
    """Take the new files of ``source`` into ``store``, then stop."""
    def keep(batch: DataFrame, number: int) -> None:
        (batch.distinct().withColumn("week_start", F.date_trunc("week", "logged_at").cast("date"))
         .withColumn("batch", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_start", "batch").parquet(store))

    (spark.readStream.schema(SCHEMAS["plays"]).parquet(source).writeStream.foreachBatch(keep)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def weekly_charts(plays: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played tracks of each ``week_start``, with their positions a week before."""
    users = (plays.select("week_start", "user_id", "track_id", "play_count", "split", "logged_at").distinct()
             .groupBy("week_start", "track_id", "user_id").agg(F.sum("play_count").alias("plays")))
    tracks = users.groupBy("week_start", "track_id").agg(F.sum("plays").alias("plays"), F.count("*").alias("listeners"))
    order = Window.partitionBy("week_start").orderBy(F.desc("plays"), "track_id")
    chart = tracks.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    before = chart.select(F.date_add("week_start", 7).alias("week_start"), "track_id", F.col("position").alias("previous"))
    return (chart.join(before, ["week_start", "track_id"], "left")
            .select("week_start", "position", "track_id", "plays", "listeners", "previous"))


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charts over the whole play log, read as a stream."""
    folder = run_dir(spark, "weekly-track-chart")
    # As a pattern, the path may name a single file as well as a folder.
    collect_plays(spark, table_path(data_dir, "{plays}"), folder + "/plays", folder + "/progress")
    return weekly_charts(spark.read.schema(SCHEMAS["plays"] + ", week_start date, batch int").parquet(folder + "/plays"))


# Reference SQL (DuckDB) over views named after the tables.
WEEKLY_TRACK_CHART_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('week', logged_at) AS DATE) AS week_start, track_id, CAST(sum(play_count) AS BIGINT) AS plays,
         count(DISTINCT user_id) AS listeners
  FROM (SELECT DISTINCT * FROM plays) GROUP BY ALL),
c AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id) AS position
  FROM t QUALIFY position <= 100)
SELECT c.week_start, c.position, c.track_id, c.plays, c.listeners, b.position AS previous
FROM c LEFT JOIN c b ON b.track_id = c.track_id AND b.week_start = c.week_start - 7
"""
