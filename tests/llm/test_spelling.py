import random
import zlib

import numpy as np

from lodestar.llm.spelling import RUNS, count_words, group_variants, near_words, one_edit


def one_apart(a: str, b: str) -> bool:
    """Plain version: try every edit of the longer word."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1:] == b for k in range(len(a)))


def invented_words(n: int, seed: int, letters: str = "abé", longest: int = 9) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(n)})


def test_pairs_of_one_edit_equal_all_comparisons():
    for seed, letters in enumerate(["ab", "abé", "abcdefg"]):
        words = invented_words(300, seed, letters) + ["zz" * 300, "zz" * 300 + "y"]
        asked = np.arange(0, len(words), 2)
        a, b = one_edit(words, asked)
        got = sorted(zip(a.tolist(), b.tolist(), strict=True))
        assert got == [(i, j) for i in asked.tolist() for j in range(len(words)) if one_apart(words[i], words[j])]
    assert [len(x) for x in one_edit([], np.arange(0))] == [0, 0]
    assert [len(x) for x in one_edit(["word"], np.arange(1))] == [0, 0]


def test_split_lists_find_every_pair_once(spark):
    words = [w for w in invented_words(900, 5) if len(w) > 2]
    table = spark.createDataFrame([(w, 3 + k) for k, w in enumerate(words)], "word string, n bigint")
    expected = sorted((a, b, 3 + k) for a in words for k, b in enumerate(words) if one_apart(a, b))
    for most in (20_000, 60, 2):
        assert sorted(map(tuple, near_words(table, most).collect())) == expected


def test_forms_and_roots_follow_the_counts(spark):
    counts = {"colour": 80, "color": 200, "colr": 9, "colours": 30, "coloors": 2, "alone": 5, "atone": 5, "stone": 12}
    got = {r.word: r for r in group_variants(spark.createDataFrame([*counts.items()], "word string, n bigint")).collect()}
    assert {w: (r.form, r.root, r.n_near, r.form_n) for w, r in got.items()} == {
        "color": (None, "color", 2, None), "colour": ("color", "color", 2, 200), "colr": ("color", "color", 1, 200),
        "colours": ("colour", "color", 2, 80), "coloors": ("colours", "color", 1, 30), "alone": (None, "alone", 1, None),
        "atone": ("stone", "stone", 2, 12), "stone": (None, "stone", 1, None)}
    assert group_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_words_are_counted_with_slips(spark):
    rows = [(i, "Straße ÉTUDE étude words-words WORDS don't " * 3) for i in range(150)] + [(None, "words"), (7, None), (8, "")]
    plain = {}
    for i, text in rows:
        for run in RUNS.findall(text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if h % 97 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            plain[word] = plain.get(word, 0) + 1
    expected = {w: n for w, n in plain.items() if len(w) >= 5 and n >= 3}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumnRenamed("doc_id", "id")
    assert {r.word: r.n for r in count_words(docs, "id").collect()} == expected
    assert len(expected) > 4  # slips are among them
