"""Sparse 2-D grids: wrap-around convolution of many grids with a small kernel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grid_cells(vectors: DataFrame, key: str, values: str, cols: int) -> DataFrame:
    """Lay each flat vector out as a grid row by row: non-zero cells (grid_id, row, col, value)."""
    ex = vectors.select(F.col(key).alias("grid_id"), F.posexplode(values).alias("i", "value"))
    return ex.where(F.col("value") != 0).select(
        "grid_id", (F.col("i") / cols).cast("int").alias("row"), (F.col("i") % cols).cast("int").alias("col"),
        F.col("value").cast("double").alias("value"))


def circular_convolve(cells: DataFrame, kernel: list[list[float]], shape: tuple[int, int],
                      bias: float = 0.0) -> DataFrame:
    """out[(r + dr) mod R, (c + dc) mod C] += v * kernel[dr][dc], plus a constant ``bias``.

    Only non-zero cells are stored. The kernel is a literal array, so each cell
    fans out to the kernel's non-zero taps on the map side and one ``groupBy``
    per output cell sums them (partial aggregation first). A non-zero bias makes
    the output dense, so then every cell of every grid is produced.
    """
    R, C = shape
    taps = [(dr, dc, float(w)) for dr, row in enumerate(kernel) for dc, w in enumerate(row) if w != 0]
    if len(kernel) > R or max(len(r) for r in kernel) > C:
        raise ValueError("the kernel must not be larger than the grid")
    tap_arr = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"), F.lit(w).alias("w"))
                        for dr, dc, w in taps])
    spread = cells.select("grid_id", "row", "col", "value", F.inline(tap_arr)).select(
        "grid_id", F.pmod(F.col("row") + F.col("dr"), F.lit(R)).alias("row"),
        F.pmod(F.col("col") + F.col("dc"), F.lit(C)).alias("col"), (F.col("value") * F.col("w")).alias("v"))
    out = spread.groupBy("grid_id", "row", "col").agg(F.sum("v").alias("value"))
    if bias == 0:
        return out.where(F.col("value") != 0)
    dense = cells.select("grid_id").distinct().select(
        "grid_id", F.explode(F.sequence(F.lit(0), F.lit(R * C - 1))).alias("i")).select(
        "grid_id", (F.col("i") / C).cast("int").alias("row"), (F.col("i") % C).cast("int").alias("col"))
    return dense.join(out, ["grid_id", "row", "col"], "left").select(
        "grid_id", "row", "col", (F.coalesce("value", F.lit(0.0)) + F.lit(bias)).alias("value"))
