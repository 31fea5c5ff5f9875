import re
from collections import Counter

from lodestar.llm.quality import apply_rules, judge_hosts

COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(inside))


def test_measures_equal_a_plain_count(spark):
    run = " ".join(f"w{k}" for k in range(12))
    texts = [None, "", "\n\n", "a\tb\x0bc\n a\tb", f"{run}\n{run}\n{run}", "x " * 30, f"{run} z {run} y {run[:20]}",
             "é#*$%&|<> \x85 x", " ".join(str(k % 97) for k in range(5000)), run]
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, source string, n_words int")
    for row in apply_rules(docs).collect():
        expected = by_hand(texts[row.doc_id])
        assert tuple(row[c] for c in COLUMNS) == expected
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_hosts_are_judged_by_shrunk_rates(spark):
    good = " ".join(f"word{k}" for k in range(40))
    rows = [(i, good if i % 10 else "short", "fine") for i in range(200)]
    rows += [(1000 + i, "short" if i % 10 else good, "junk") for i in range(200)]
    rows += [(2000, "short", "new"), (2001, good, "new"), (2002, good, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.kept for r in apply_rules(docs).collect()}
    assert all(kept[i] == (text == good and host != "junk") for i, text, host in rows)
    assert apply_rules(docs.limit(0)).count() == 0
    one = judge_hosts(spark.createDataFrame([("a", True)] * 3 + [("b", False)] * 300, "host string, broken boolean"))
    assert {r.host: r.n_broken for r in one.collect()} == {"a": 3, "b": 0}
