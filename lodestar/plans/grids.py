"""Grid jobs: every embedding vector laid out as an 8 x 8 grid and convolved with a small kernel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import grids as gr
from lodestar.sources.tables import read_table

KERNEL = [[1.0, 2.0], [3.0, 4.0]]
SHAPE = (8, 8)


def circular_convolve(spark: SparkSession, data_dir: str, kernel=None, bias: float = 0.0) -> DataFrame:
    emb = read_table(spark, data_dir, "embeddings")
    cells = gr.grid_cells(emb, "vec_id", "embedding", SHAPE[1])
    return gr.circular_convolve(cells, kernel or KERNEL, SHAPE, bias)


CIRCULAR_CONVOLVE_SQL = """
WITH cells AS (
  SELECT vec_id AS grid_id, CAST((i - 1) // 8 AS INTEGER) AS row, CAST((i - 1) % 8 AS INTEGER) AS col, v
  FROM (SELECT vec_id, unnest(embedding) AS v, generate_subscripts(embedding, 1) AS i FROM embeddings)
  WHERE v <> 0),
k AS (SELECT * FROM (VALUES (0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0)) t(dr, dc, w)),
s AS (SELECT grid_id, CAST((row + dr) % 8 AS INTEGER) AS row, CAST((col + dc) % 8 AS INTEGER) AS col,
             sum(CAST(v AS DOUBLE) * w) AS value
      FROM cells, k GROUP BY ALL)
SELECT * FROM s WHERE value <> 0
"""
