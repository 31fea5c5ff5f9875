"""Sharding by size with Karmarkar-Karp differencing.

Rows with equal texts form a group that stays together. A partial partition
spreads some groups over all shards; at first, each group is one, with all its
bytes in one shard. The two partial partitions with the largest spread between
their fullest and emptiest shard are combined again and again, one's fullest
with the other's emptiest, until one is left.

The few large groups are differenced first. Small ones are dealt to bundles,
each differenced in its own task together with its part of the bytes that the
shards hold already, so that it fills the space left. Some bundles are held back
to even out what the others leave. So no task sees more than a bundle, and the
driver only the shards' sizes.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import saved


def difference(partials: list[list[tuple[int, object]]]) -> list[tuple[int, object]]:
    """Combine partial partitions, lists of (bytes, content) per shard, into one.

    The content of a combined shard is the pair of the contents it came from.
    """
    heap = []
    for order, shards in enumerate(partials):
        shards = sorted(shards, key=lambda s: -s[0])
        heap.append((shards[-1][0] - shards[0][0], order, shards))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = sorted(((x + y, (p, q) if p is not None and q is not None else q if p is None else p)
                       for (x, p), (y, q) in zip(a, reversed(b), strict=True)), key=lambda s: -s[0])
        heapq.heappush(heap, (both[-1][0] - both[0][0], order, both))
        order += 1
    return heap[0][2]


def _leaves(content) -> list:
    """The parts that a combined content holds."""
    found, stack = [], [content]
    while stack:
        x = stack.pop()
        if type(x) is tuple:
            stack += x
        elif x is not None:
            found.append(x)
    return found


def _spread_groups(held: list[int]):
    """Deal a bundle of groups to shards that hold some bytes already."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Each combined shard has one of these marks, -1 for shard 0, -2 for shard 1 and so on.
        partials = [[(size, -1 - shard) for shard, size in enumerate(held)]]
        partials += [[(size, i)] + [(0, None)] * (len(held) - 1) for i, size in enumerate(rows["bytes"].tolist())]
        shards = np.zeros(len(rows), np.int32)
        for _, content in difference(partials):
            found = _leaves(content)
            shards[[i for i in found if i >= 0]] = -1 - min(found)
        return rows.assign(shard=shards)[["part", "shard", "bytes"]]
    return run


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 8, bundle_groups: int = 50_000, fan_in: int = 500) -> DataFrame:
    """Deal rows to shards of nearly equal bytes: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length (0 for null) plus ``overhead``, ``slot``
    the row's place in its shard, without gaps from 0. Rows with equal texts
    share a shard, unless they have more bytes than a shard's fair share; such a
    group fits no shard and is dealt in small parts. Null texts form a group like any other.
    Repeated rows and rows without an id are dealt like all others. A bundle has about
    ``bundle_groups`` groups, and one in ``fan_in`` bundles (2 at least) is held back.
    """
    text = F.col(text_col).cast("string")
    # Rows of one text are told apart by a hash of their id; repeated rows go together.
    rows = saved(docs.select(
        F.col(id_col).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("bigint").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("bigint").alias("text_crc32"),
        F.coalesce(F.md5(text), F.lit("")).alias("text_key")), "sized-rows")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    total, n_groups = groups.agg(F.sum("bytes"), F.count("*")).first()
    small, share = max(1, (total or 0) // (50 * n_shards)), -(-(total or 0) // n_shards)
    # At most 50 * n_shards groups are large, so joins with them are with a tiny table.
    large = saved(groups.where(F.col("bytes") > small).select(
        "text_key", F.when(F.col("bytes") > share, F.ceil(F.col("bytes") / small)).otherwise(1).alias("parts")), "large-groups")
    large_rows = (rows.join(F.broadcast(large), "text_key")
                  .withColumn("part", F.concat_ws("-", "text_key", F.pmod(F.xxhash64("doc_id"), "parts"))))
    small_rows = rows.join(F.broadcast(large), "text_key", "left_anti").withColumnRenamed("text_key", "part")
    loads = [0] * n_shards

    def deal(parts: DataFrame, by: str, share_of: int) -> DataFrame:
        """Shards of groups, each bundle filling its share of the space; adds their bytes to the loads."""
        held = [(load - min(loads)) // share_of for load in loads]
        dealt = saved(parts.groupBy(by).applyInPandas(_spread_groups(held), "part string, shard int, bytes bigint"), "dealt-groups")
        for r in dealt.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect():
            loads[r["shard"]] += r["bytes"]
        return dealt.select("part", "shard")

    sized = large_rows.groupBy("part").agg(F.sum("size").alias("bytes")).withColumn("bundle", F.lit(0))
    columns = ["doc_id", "size", "text_crc32", "shard"]
    placed = large_rows.join(F.broadcast(deal(sized, "bundle", 1)), "part").select(columns)

    left = -(-max(1, n_groups) // bundle_groups)
    sized = saved(small_rows.groupBy("part").agg(F.sum("size").alias("bytes"))
                  .withColumn("bundle", F.pmod(F.xxhash64("part"), F.lit(left))), "small-groups")
    dealt = None
    while left:
        kept = -(-left // max(2, fan_in)) if left > 1 else 0
        step = deal(sized.where((F.col("bundle") >= kept) & (F.col("bundle") < left)), "bundle", left)
        dealt, left = step if dealt is None else dealt.union(step), kept
    placed = saved(placed.union(small_rows.join(dealt, "part").select(columns)), "placed-rows")
    return number_rows(placed, "shard", "doc_id", "slot")


def number_rows(rows: DataFrame, by: str, order: str, name: str, chunks: int = 64) -> DataFrame:
    """Number the rows of each ``by`` from 0 without gaps, chunk by chunk of ``order``'s hash.

    Chunks are numbered in their own tasks and moved up by the sizes of those before.
    """
    from pyspark.sql import Window

    chunked = rows.withColumn("_chunk", F.pmod(F.xxhash64(order), F.lit(chunks)))
    before = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (chunked.groupBy(by, "_chunk").count()
              .select(by, "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(by, "_chunk").orderBy(order))
    return (chunked.withColumn("_n", within).join(starts, [by, "_chunk"])
            .withColumn(name, (F.col("_start") + F.col("_n") - 1).cast("bigint")).drop("_chunk", "_start", "_n"))
