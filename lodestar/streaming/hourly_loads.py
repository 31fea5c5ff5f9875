"""Merge hourly station loads into the deduplicated table as files arrive.

Late and repeated deliveries are common in the hourly feed. Each micro-batch
of new files is merged on the station-hour key (latest load wins) into the
table written by :func:`lodestar.plans.traffic.merge_latest_loads`. The merge
is idempotent, so a batch replayed after a failure leaves the same table, and
the stream's checkpoint records which files were already taken.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodestar.plans.traffic import HOURLY_SCHEMA, merge_latest_loads


def start_hourly_merge(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                       available_now: bool = True, max_files_per_batch: int = 100) -> StreamingQuery:
    """Start merging new Parquet files of ``source_dir`` into ``table_path``.

    With ``available_now`` the query processes every file present and stops,
    which suits scheduled runs; otherwise it keeps polling for new files.
    """
    stream = (spark.readStream.schema(HOURLY_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_batch).parquet(source_dir))

    def merge(batch, _epoch):
        merge_latest_loads(spark, batch, table_path)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
