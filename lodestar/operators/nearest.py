"""Nearest rows by Euclidean distance, exactly, without comparing everything with everything.

Space is cut into cells with about equally many points. Each asked row is first
compared with the points of its own cell. The distance found there says which
other cells can still hold a nearer point; few do, and the row goes on to those
alone. In a cell, points lie in small boxes, and boxes too far away are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLACK = 1 + 1e-9  # for rounding in distances to boxes
SAMPLE = 100_000  # points at most that decide where to cut; cells hold all points


class Cuts:
    """Cuts at medians that divide space into boxes with at most ``most`` of the given points, or with one place."""

    def __init__(self, at: np.ndarray, most: int):
        self.nodes, self.boxes = [], 0
        self.root = self._cut(at, most)

    def _cut(self, at: np.ndarray, most: int) -> int:
        if len(at) <= most or not np.ptp(at, axis=0).any():
            self.boxes += 1
            return -self.boxes
        d = int(at.std(0).argmax()) if at.std(0).any() else int(np.ptp(at, axis=0).argmax())
        column = at[:, d]
        value = np.median(column)
        if value == column.min():
            value = column[column > value].min()
        number = len(self.nodes)
        self.nodes.append(None)
        self.nodes[number] = (d, value, self._cut(at[column < value], most), self._cut(at[column >= value], most))
        return number

    def box(self, at: np.ndarray) -> np.ndarray:
        """The number of the box that each point lies in."""
        node, open_ = np.full(len(at), self.root), np.arange(len(at) if self.nodes else 0)
        if self.nodes:
            dims, values, below, above = (np.array(c) for c in zip(*self.nodes, strict=True))
        while len(open_):
            n = node[open_]
            node[open_] = np.where(at[open_, dims[n]] < values[n], below[n], above[n])
            open_ = open_[node[open_] >= 0]
        return -node - 1


def gaps(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The distance of each point from each box."""
    total = np.zeros((len(at), len(low)))
    for d in range(at.shape[1]):
        x = at[:, d, None]
        total += np.maximum(np.maximum(low[:, d] - x, x - high[:, d]), 0) ** 2
    return np.sqrt(total)


def search(asked: np.ndarray, reach: np.ndarray, at: np.ndarray, names: np.ndarray, n: int) -> Iterator[tuple]:
    """The ``n`` nearest points within ``reach`` of each asked one: its row, names and distances, some rows at a time."""
    cuts = Cuts(at, 200)
    box = cuts.box(at)
    order = np.lexsort((names, box))
    at, names = at[order], names[order]
    starts = np.flatnonzero(np.diff(box[order], prepend=-1))
    ends = [*starts[1:].tolist(), len(at)]
    low, high = np.minimum.reduceat(at, starts), np.maximum.reduceat(at, starts)
    together = np.argsort(cuts.box(asked), kind="stable")
    for start in range(0, len(asked), 512):
        part = together[start:start + 512]
        own, limit, best, found = asked[part], reach[part], np.full((len(part), n), np.inf), []
        gap = gaps(own, low, high)
        for b in np.argsort(gap.mean(0)).tolist():
            rows = np.flatnonzero(gap[:, b] <= limit * SLACK)
            if not len(rows):
                continue
            held, distance = at[starts[b]:ends[b]], np.zeros((len(rows), ends[b] - starts[b]))
            for d in range(at.shape[1]):
                distance += (own[rows, d, None] - held[None, :, d]) ** 2
            np.sqrt(distance, out=distance)
            best[rows] = np.partition(np.hstack([best[rows], distance]), n - 1, axis=1)[:, :n]
            limit[rows] = np.minimum(limit[rows], best[rows].max(1))
            # All that are as near as the n-th one are kept, as names decide between equals.
            row, place = np.nonzero(distance <= limit[rows, None])
            found.append((rows[row], starts[b] + place, distance[row, place]))
        if found:
            row, place, distance = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((names[place], distance, row))
            order = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) < n]
            yield part[row[order]], names[place[order]], distance[order]


def nearest_rows(asked: DataFrame, points: DataFrame, key: str, columns: list[str], k: int,
                 apart: bool = False, size: int = 50_000) -> DataFrame:
    """The ``k`` points nearest to each asked row: ``key, rank, near, distance``.

    ``columns`` hold numbers without NULLs, best between 0 and 1, and keys are
    whole numbers that no other row of their table has. Of equally
    distant points, those with the smaller keys count. With ``apart``, a row is not
    its own neighbour. With fewer than ``k`` points, all are returned.
    ``size``: about how many points a cell has.
    """
    place = lambda rows: rows.select(F.col(key).alias("key"), F.array(*[F.col(c).cast("double") for c in columns]).alias("at"))
    asked, points = place(asked), place(points)
    kind = points.schema["key"].dataType.simpleString()
    wanted = k + apart
    # Of many points at one place, only the first ones can count.
    first = Window.partitionBy("at").orderBy("key")
    points = points.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= wanted).drop("_n").checkpoint()
    total = points.count()
    if not total or not asked.limit(1).count():
        return asked.sparkSession.createDataFrame([], f"{key} {kind}, rank int, near {kind}, distance double")
    sample = points.where(F.pmod(F.xxhash64("key"), F.lit(total)) < SAMPLE).select("at").toPandas()["at"]
    sample = np.stack(sample) if len(sample) else np.zeros((1, len(columns)))
    cuts = Cuts(sample, max(1, math.ceil(size * len(sample) / total)))

    def in_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(cell=cuts.box(np.stack(rows["at"])))

    placed = f"key {kind}, at array<double>, cell int"
    asked, points = (rows.mapInPandas(in_cells, placed).checkpoint() for rows in (asked, points))
    ends = [F.array(*[f(F.col("at")[d]) for d in range(len(columns))]).alias(name) for name, f in (("low", F.min), ("high", F.max))]
    boxes = points.groupBy("cell").agg(*ends).toPandas()  # one row for each cell
    cells, low, high = boxes["cell"].to_numpy(), np.stack(boxes["low"]), np.stack(boxes["high"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = rows[rows["reach"].notna()], rows[rows["reach"].isna()]
        out = [pd.DataFrame({"key": one["key"][:0], "near": one["key"][:0], "distance": np.empty(0)})]
        if len(one) and len(other):
            keys = one["key"].to_numpy()
            out = [pd.DataFrame({"key": keys[row], "near": near, "distance": distance}) for row, near, distance in search(
                np.stack(one["at"]), one["reach"].to_numpy(), np.stack(other["at"]), other["key"].to_numpy(), wanted)] or out
        return pd.concat(out)

    def compared(asked: DataFrame) -> DataFrame:
        """The nearest points in the cells that the asked rows are sent to. Crowds in a cell are divided."""
        crowds = asked.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias("parts")).checkpoint()
        groups = crowds.agg(F.sum("parts")).first()[0] or 1
        asked = asked.join(crowds, "cell").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")).drop("parts")
        held = (points.join(crowds, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
                .withColumn("reach", F.lit(None).cast("double")))
        return (asked.unionByName(held).repartition(2 * groups, "cell", "part").groupBy("cell", "part")
                .applyInPandas(compare, f"key {kind}, near {kind}, distance double"))

    def further(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), 1000):
                some = rows.iloc[start:start + 1000]
                near = gaps(np.stack(some["at"]), low, high) <= some["reach"].to_numpy()[:, None] * SLACK
                row, cell = np.nonzero(near & (some["cell"].to_numpy()[:, None] != cells))
                yield some.iloc[row].assign(cell=cells[cell])

    found = compared(asked.withColumn("reach", F.lit(math.inf))).checkpoint()
    reach = found.groupBy("key").agg(F.when(F.count("*") >= wanted, F.max("distance")).alias("reach"))
    open_ = asked.join(reach, "key", "left").withColumn("reach", F.coalesce("reach", F.lit(math.inf)))
    found = found.unionByName(compared(open_.mapInPandas(further, placed + ", reach double").checkpoint()))
    if apart:
        found = found.where("key != near")
    order = Window.partitionBy("key").orderBy("distance", "near")
    return (found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select(F.col("key").alias(key), "rank", "near", "distance"))
