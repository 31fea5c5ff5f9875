import os
import random

import pytest
from pyspark.sql import functions as F

from lodestar.operators.qa import best_threshold
from lodestar.plans import forecasting
from lodestar.sources.files import read_ragged_series


def scores(prediction, answer):
    """Plain version of both measures."""
    words = [[w for w in "".join(c for c in (t or "").lower() if c not in ".,!").split() if w not in ("a", "an", "the")]
             for t in (prediction, answer)]
    p, g = words
    shared = sum(min(p.count(w), g.count(w)) for w in {*p})
    return {"exact": float(p == g), "f1": 2 * shared / (len(p) + len(g)) if p or g else 1.0}


def test_best_threshold_equals_a_loop_over_all(spark):
    rng = random.Random(3)
    words = ["The", "fox", "fox,", "a", "red", "den"]
    text = lambda: rng.choice([None, "", " ".join(rng.choices(words, k=rng.randint(1, 4)))])
    rows = [(text() or "", text(), rng.randint(0, 12) / 10) for _ in range(150)]
    got = {r.metric: r for r in best_threshold(spark.createDataFrame(rows, "prediction string, answer string, score double")).collect()}
    for metric in ("exact", "f1"):
        tried = {t: 100 * sum(scores(p if s <= t else "", a)[metric] for p, a, s in rows) / len(rows) for t in {0.0, *(s for *_, s in rows)}}
        best = max(tried.values())
        assert got[metric].value == pytest.approx(best)
        assert got[metric].threshold == min(t for t, v in tried.items() if v >= best - 1e-9)


def lcs(a, b):
    rows = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, rows[j] = rows[j], last + 1 if x == y else max(rows[j], rows[j - 1])
    return rows[-1]


def test_forecast_timing_is_bounded_and_skips_nothing(spark, sf001):
    rows = forecasting.forecast_timing(spark, sf001).collect()
    panel = forecasting._panel(spark, sf001)
    assert len(rows) == panel.count() and all(abs(r.delay) <= 48 for r in rows)


def test_ragged_lines_are_read_whole(spark, tmp_path):
    long = ",".join(map(str, range(5000)))
    folder = tmp_path / "frequency=Daily"
    os.makedirs(folder)
    (folder / "a.csv").write_text(f'name,V2,V3\n"D ""1"", x","1.5","2",,\nD2,,3,,NaN,\nD3\nD4,{long}\n')
    (folder / "b.csv").write_text("name,V2\nD5, 7 ,\n\n")
    got = {r.series_id: r for r in read_ragged_series(spark, str(tmp_path)).withColumn("n", F.size("values")).collect()}
    assert {k: r.n for k, r in got.items()} == {'D "1", x': 2, "D2": 2, "D3": 0, "D4": 5000, "D5": 1}
    assert got['D "1", x']["values"] == [1.5, 2.0] and {r.frequency for r in got.values()} == {"Daily"}
