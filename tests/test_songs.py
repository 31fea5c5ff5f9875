import re
from collections import Counter

import pandas as pd
import pytest

from lodestar.functions.text import ENGLISH_STOP_WORDS, lcs_length


def lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_lcs_matches_dynamic_programming():
    import random
    rnd = random.Random(3)
    for _ in range(300):
        a = "".join(rnd.choice("abcé ") for _ in range(rnd.randint(0, 70)))
        b = "".join(rnd.choice("abcé ") for _ in range(rnd.randint(0, 70)))
        assert lcs_length(a, b) == lcs_dp(a, b)


PUNCT = "!#$%&()*+,-./:;<=>?@[\\]^_`{|}~–"


def brute_word_frequency(lyrics, k=20):
    texts = [t for t in pd.unique(pd.Series(list(zip(lyrics.track_name, lyrics.artist_name, lyrics.lyrics))))
             if t[2] is not None]
    stop = set(ENGLISH_STOP_WORDS)
    pieces, counts = 0, Counter()
    for _, _, text in texts:
        clean = re.sub(r"\[.*?\]", "", text.replace("\n", " "))
        pieces += len(clean.split(" "))
        s = clean.translate(str.maketrans("", "", PUNCT)).replace("​", " ").strip().lower()
        counts.update(w for w in s.split() if w not in stop)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, t, n, 10000.0 * n / pieces) for i, (t, n) in enumerate(top)]


def test_sentiment_rules(spark):
    from pyspark.sql import functions as F
    from lodestar.operators.sentiment import with_sentiment
    lex = {"good": 2.0, "bad": -2.0}  # made-up lexicon for the test
    texts = ["good", "not good", "very good", "GOOD day", "good but bad", "good!!", "nothing here"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = [r.s for r in with_sentiment(df, "t", lex).collect()]
    comp = [r.compound for r in rows]
    assert comp[0] == pytest.approx(2 / (4 + 15) ** 0.5)
    assert comp[1] < 0 and comp[2] > comp[0] and comp[3] > comp[0]
    assert comp[4] < 0  # "bad" after "but" outweighs "good" before it
    assert comp[5] > comp[0]
    assert comp[6] == 0 and rows[6].neu == 1.0


def test_sentiment_mix_labels(spark):
    from lodestar.operators.sentiment import sentiment_mix
    scores = spark.createDataFrame([(0.5,), (0.51,), (-0.5,)], "compound double")
    got = {r.label: r.lyrics for r in sentiment_mix(scores).collect()}
    assert got == {"Neu": 2, "Pos": 1}
