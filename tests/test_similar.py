import random
from collections import defaultdict

import pytest

from lodestar.operators.similar import similar_items


def by_hand(rows, k):
    """Plain version: compare all pairs of items."""
    users = defaultdict(set)
    for user, item in rows:
        if user is not None and item is not None:
            users[item].add(user)
    out = []
    for a in users:
        near = sorted((-len(users[a] & users[b]) / len(users[a] | users[b]), b) for b in users if b != a and users[a] & users[b])
        out += [(a, rank, b, pytest.approx(-s)) for rank, (s, b) in enumerate(near[:k], 1)]
    return sorted(out, key=lambda r: r[:2])


def test_busy_users_and_an_item_of_everyone_lose_no_pair(spark):
    rng = random.Random(5)
    rows = [(f"u{rng.randrange(40)}", f"i{rng.randrange(60):02d}") for _ in range(250)]
    rows += [(f"u{u}", "i99") for u in range(40)]  # an item that everyone uses
    rows += [("all", f"i{n:02d}") for n in range(100)] + [("most", f"i{n:02d}") for n in range(0, 90, 2)]  # busy users
    rows += [(None, "i01"), ("u1", None), *rows[:20]]
    uses = spark.createDataFrame(rows, "who string, what string")
    expected = by_hand(rows, 4)
    for busy, block in ((1000, 2000), (20, 2000), (12, 7), (2, 20)):
        got = similar_items(uses, "who", "what", 4, busy, block).collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected, (busy, block)
    assert similar_items(uses.limit(0), "who", "what").count() == 0


def test_pairs_are_counted_without_a_join(spark, capsys):
    uses = spark.createDataFrame([(f"u{n % 7}", f"i{n}") for n in range(50)], "who string, what string")
    similar_items(uses, "who", "what").explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("Join ") == 3  # numbers for items, and both names at the end
