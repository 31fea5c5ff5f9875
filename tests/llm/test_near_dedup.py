import random

import numpy as np

from lodestar.llm.near_dedup import components, likely_similarity, merge, near_duplicates, shingles, sketch


def by_hand(rows, words, percent):
    """Plain version: compare all pairs and follow the links."""
    sets = {}
    for i, text in rows:
        w = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    top = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return {i: (len(sets[i]), top[i]) for i in sets}


def made_up(n_groups=25, seed=3):
    """Invented texts: groups of copies that drift apart, so that some are linked only through others."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(n_groups):
        text = rng.choices(vocabulary, k=rng.randint(1, 150))
        for _ in range(rng.randint(1, 8)):
            rows.append(" ".join(text))
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rows += [None, "", " \n", "one", "One", "one two", "ONE  two"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def results(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_components_equal_those_of_all_pairs(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, bands int")
    for words in (2, 5):
        assert results(near_duplicates(docs, words=words)) == by_hand(rows, words, 80)


def test_candidates_in_many_blocks_give_the_same_components(spark):
    rng = random.Random(5)
    text = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(90):  # one long chain of slightly changed copies
        text[rng.randrange(120)] = f"new{i}"
        rows.append((i, " ".join(text)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert results(near_duplicates(docs, words=2, block=1500)) == by_hand(rows, 2, 80)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_registers_merge_and_estimate_similarity():
    a, b = shingles(" ".join(map(str, range(1000))), 1), shingles(" ".join(map(str, range(200, 1200))), 1)
    assert (merge(sketch(a), sketch(b)) == sketch(np.union1d(a, b))).all()
    assert abs(likely_similarity(sketch(a), len(a), sketch(b)[None], np.array([len(b)]))[0] - 800 / 1200) < 0.12


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {k: 100 for k in range(101, 140)}
