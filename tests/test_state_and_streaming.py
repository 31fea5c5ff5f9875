import os
import tempfile

from pyspark.sql import functions as F

from lodestar.operators.traffic import station_daily_features
from lodestar.plans import traffic
from lodestar.streaming.hourly_loads import start_hourly_merge
from lodestar.streaming.late_loads import LATE_LOAD_CORRECTIONS_SQL, TOTALS, corrections, keep_totals
from tests.oracle import assert_same


def test_stream_merge_equals_batch_dedup(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src, table, ckpt = (os.path.join(work, p) for p in ("src", "table", "ckpt"))
    hours = spark.read.parquet(f"{sf001}/station_hours.parquet")
    # Deliver the feed in three parts, the later ones holding the late loads.
    parts = [hours.where(F.dayofmonth("loaded_at") <= 10), hours.where(F.dayofmonth("loaded_at").between(11, 20)),
             hours.where(F.dayofmonth("loaded_at") > 20)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(src)
        start_hourly_merge(spark, src, table, ckpt).awaitTermination()
    got = traffic.read_latest_loads(spark, table)
    exp = traffic.station_hourly_dedup(spark, sf001, os.path.join(work, "batch"))
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0


def test_totals_do_not_depend_on_batches(spark, sf001, tmp_path):
    src, store, totals, progress = (str(tmp_path / p) for p in ("src", "store", "totals", "progress"))
    hours = spark.read.parquet(f"{sf001}/station_hours.parquet")
    for part in range(3):
        # The second delivery repeats the first one.
        hours.where(F.pmod(F.xxhash64("loaded_at"), F.lit(3)).isin([part, 0] if part == 1 else [part])).coalesce(1) \
            .write.mode("append").parquet(src)
        keep_totals(spark, src, store, totals, progress)
    assert_same(corrections(spark.read.schema(TOTALS).parquet(totals)), LATE_LOAD_CORRECTIONS_SQL, sf001)
