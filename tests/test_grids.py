import pytest

from lodestar.operators import grids as gr
from lodestar.plans import grids
from tests.oracle import assert_same


def test_matches_sql(spark, sf001):
    assert_same(grids.circular_convolve(spark, sf001), grids.CIRCULAR_CONVOLVE_SQL, sf001)


def test_small_case(spark):
    cells = spark.createDataFrame([(1, 2, 2, 1.0)], "grid_id long, row int, col int, value double")
    out = {(r.row, r.col): r.value for r in gr.circular_convolve(cells, [[1, 2], [3, 4]], (3, 3)).collect()}
    assert out == {(2, 2): 1.0, (2, 0): 2.0, (0, 2): 3.0, (0, 0): 4.0}


def test_bias_makes_dense(spark):
    cells = spark.createDataFrame([(1, 0, 0, 1.0)], "grid_id long, row int, col int, value double")
    out = gr.circular_convolve(cells, [[2.0]], (2, 2), bias=0.5).collect()
    assert sorted((r.row, r.col, r.value) for r in out) == [(0, 0, 2.5), (0, 1, 0.5), (1, 0, 0.5), (1, 1, 0.5)]
