from pyspark.sql import functions as F

from lodestar.operators.relational import dense_index, smallest_n
from lodestar.operators.series import difference


def test_numbers_have_no_gaps_in_a_large_table_with_more_columns(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.md5(F.col("id").cast("string")).alias("more"))
    found = dense_index(rows, [F.col("k")], "i").agg(F.min("i"), F.max("i"), F.count_distinct("i"), F.count("more")).first()
    assert tuple(found) == (0, 299_999, 300_000, 300_000)


def test_difference_of_a_long_series(spark):
    values = [float(t * t % 1009) for t in range(20_000)]
    got = difference(spark.createDataFrame([("a", values)], "series_id string, train_values array<double>")).collect()
    assert len(got) == 20_000 - 49
    assert all(r.value == values[r.t] - values[r.t - 48] - values[r.t - 1] + values[r.t - 49] for r in got)


def test_smallest_rows_are_exact_if_all_scores_are_equal(spark):
    rows = spark.range(5000).selectExpr("0.5D as u", "id % 50 as tie", "id")
    for n in (0, 7, 1234, 4999, 6000):
        got = smallest_n(rows, n, "u", "tie").groupBy("tie").count().collect()
        assert sum(r["count"] for r in got) == min(n, 5000)
        full, rest = divmod(min(n, 5000), 100)
        assert sorted((r["tie"], r["count"]) for r in got) == [(t, 100) for t in range(full)] + [(full, rest)] * (rest > 0)
