import numpy as np
import pytest

from lodestar.operators.nearest import Cuts, gaps, nearest_rows, search
from lodestar.plans import credit_history
from lodestar.sources.tables import read_table


def by_hand(asked, points, k, apart):
    """Plain version: the distances to all points."""
    out = []
    for i, a in asked:
        near = sorted((float(np.sqrt(((np.array(a) - np.array(b)) ** 2).sum())), j) for j, b in points if not (apart and i == j))
        out += [(i, rank, j, pytest.approx(d, abs=1e-12)) for rank, (d, j) in enumerate(near[:k], 1)]
    return out


def test_neighbours_equal_all_comparisons(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(0, 12, 3).astype(float) / 11) for i in range(400)]  # with many equal distances
    rows += [(400 + i, np.array([0.5, 0.5, 0.5])) for i in range(60)] + [(900, np.array([7.0, -3.0, 0.0]))]
    table = spark.createDataFrame([(i, *map(float, at)) for i, at in rows], "id bigint, a double, b double, c double")
    for size, k, apart in ((5000, 4, True), (40, 4, True), (25, 3, False), (60, 500, False)):
        asked = rows[::7]
        got = nearest_rows(table.where(table["id"].isin([i for i, _ in asked])),
                           table, "id", ["a", "b", "c"], k, apart, size).collect()
        assert sorted(map(tuple, got)) == by_hand(asked, rows, k, apart), (size, k, apart)
    assert nearest_rows(table.limit(0), table, "id", ["a"], 2).count() == 0


def test_most_points_are_never_compared():
    rng = np.random.default_rng(3)
    points, asked = rng.normal(0.5, 0.15, (40_000, 6)), rng.normal(0.5, 0.15, (300, 6))
    found = [np.concatenate(c) for c in zip(*search(asked, np.full(300, np.inf), points, np.arange(40_000), 5), strict=True)]
    farthest = np.zeros(300)
    np.maximum.at(farthest, found[0], found[2])
    every = np.sort(np.sqrt(((asked[:, None] - points[None]) ** 2).sum(2)), axis=1)[:, 4]
    assert np.allclose(farthest, every, atol=1e-12)
    cuts = Cuts(points, 200)
    boxes = cuts.box(points)
    low, high = (np.array([f(points[boxes == b], axis=0) for b in range(cuts.boxes)]) for f in (np.min, np.max))
    assert (gaps(asked, low, high) <= farthest[:, None]).mean() < 0.2


def test_a_crowd_at_one_place_is_compared_too(spark):
    points = [(i, 0.5, 0.5) for i in range(300)] + [(300 + i, i / 50, 0.1) for i in range(50)]
    asked = [(1000 + i, 0.5, 0.5 + i / 10_000) for i in range(200)]
    tables = [spark.createDataFrame(rows, "id bigint, a double, b double") for rows in (asked, points)]
    got = nearest_rows(*tables, "id", ["a", "b"], 3, size=20).collect()
    plain = [[(i, at) for i, *at in rows] for rows in (asked, points)]
    assert sorted(map(tuple, got)) == by_hand(*plain, 3, False)


def test_comparable_applicants_are_the_nearest(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        apps = read_table(spark, folder, "applications").toPandas().drop_duplicates("sk_id_curr")
        x = apps[credit_history.COMPARED].astype(float).replace([np.inf, -np.inf], np.nan)
        past = apps["target"].notna()
        x = x.fillna(x[past].median())
        x = (x - x[past].min()) / (x[past].max() - x[past].min())
        new, old, ids = x[~past].to_numpy(), x[past].to_numpy(), apps["sk_id_curr"][past].to_numpy()
        distance = np.sqrt(((new[:, None] - old[None]) ** 2).sum(2))
        expected = {i: [ids[j] for j in np.lexsort((ids, d))[:5]] for i, d in zip(apps["sk_id_curr"][~past], distance, strict=True)}
        rows = credit_history.comparable_applicants(spark, folder).toPandas().sort_values(["sk_id_curr", "rank"])
        target = apps.set_index("sk_id_curr")["target"]
        assert (rows["target"].to_numpy() == target[rows["similar_id"]].to_numpy()).all()
        got = rows.groupby("sk_id_curr")["similar_id"].agg(list).to_dict()
        same = sum(len({*got[i]} & {*expected[i]}) for i in expected)
        assert got.keys() == expected.keys() and same >= 0.999 * 5 * len(expected)
