"""Row-order and sampling operators that stay distributed.

An unpartitioned window (``Window.orderBy`` with no ``partitionBy``) runs in a
single task. The operators here get the same answers -- running totals, dense
ranks, the first n rows -- by range-partitioning on the order, working inside
each range, and adding small per-range offsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import run_dir


def _parts(df: DataFrame, parts: int | None) -> int:
    return parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    return left.join(right, cond, "inner").drop(*[right[k] for k in keys])


def running_totals(df: DataFrame, order: list[Column], values: list[str],
                   partition_by: list[str] = (), parts: int | None = None,
                   suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``values`` in ``order`` within ``partition_by`` groups.

    Rows are range-partitioned on (groups, order); each range is summed in its
    own task, and the totals of the earlier ranges of the same group (a table
    of at most ranges x groups rows) are added back. The ranges are saved with
    their numbers first: their limits are sampled, so computing them once for
    the rows and once for the totals could give two different divisions.
    """
    partition_by = list(partition_by)
    n = _parts(df, parts)
    path = run_dir(df.sparkSession, "ranges")
    (df.repartitionByRange(n, *[F.col(c) for c in partition_by], *order)
     .withColumn("_pid", F.spark_partition_id()).write.parquet(path))
    ranged = df.sparkSession.read.parquet(path)
    w = Window.partitionBy("_pid", *partition_by).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(w).alias(f"_run_{v}") for v in values])
    totals = local.groupBy("_pid", *partition_by).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *partition_by, *[
        F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    if not partition_by:
        offsets = F.broadcast(offsets)  # one row per range: bounded by the partition count
    joined = _null_safe_join(local, offsets, ["_pid", *partition_by])
    out = joined.select("*", *[(F.col(f"_run_{v}") + F.col(f"_off_{v}")).alias(f"{v}{suffix}")
                               for v in values])
    return out.drop("_pid", *[f"_run_{v}" for v in values], *[f"_off_{v}" for v in values])


def dense_index(df: DataFrame, order: list[Column], name: str = "idx",
                partition_by: list[str] = (), parts: int | None = None) -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``order`` (a total order) within ``partition_by`` groups."""
    counted = df.withColumn("_one", F.lit(1))
    out = running_totals(counted, order, ["_one"], partition_by, parts)
    return out.withColumn(name, (F.col("_one_cum") - 1).cast("int")).drop("_one", "_one_cum")


def smallest_n(df: DataFrame, n: int, score: str, tie: str, buckets: int = 1024) -> DataFrame:
    """Exactly the ``n`` rows with the smallest ``score`` (ties by ``tie``), for a score in [0, 1).

    Rows are counted per score bucket (a table of ``buckets`` rows); every row
    below the cut bucket is kept, and only the cut bucket is ranked, over as many
    tasks as it takes, however many scores are equal.
    """
    if n <= 0:
        return df.limit(0)
    b = F.least(F.floor(F.col(score) * buckets), F.lit(buckets - 1)).cast("int")
    with_b = df.withColumn("_b", b)
    counts = sorted((r["_b"], r["count"]) for r in with_b.groupBy("_b").count().collect())
    seen, cut, need = 0, None, 0
    for bucket, c in counts:
        if seen + c >= n:
            cut, need = bucket, n - seen
            break
        seen += c
    if cut is None:
        return df
    below = with_b.where(F.col("_b") < cut)
    # A checksum of the row divides rows that are equal in score and tie.
    order = [F.col(score), F.col(tie), F.xxhash64(*[c for c in df.columns if not df.schema[c].dataType.typeName() == "map"])]
    inside = dense_index(with_b.where(F.col("_b") == cut), order, "_rn").where(F.col("_rn") < need).drop("_rn")
    return below.unionByName(inside).drop("_b")
