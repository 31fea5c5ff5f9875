import re
from collections import defaultdict

import numpy as np

from lodestar.llm.line_dedup import CuckooFilter, LineIndex, drop_repeated_lines

LONG = "This line is certainly longer than forty characters"


def by_hand(rows, low=40, docs=5):
    """Plain version: the lines that each document keeps."""
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(
        {c: c + 32 for c in range(65, 91)})
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= low and len(held[key(x)]) >= docs and max(held[key(x)]) != i)]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def made_up():
    rows = [(i, f"{LONG} {i % 4}\n  {LONG.upper()} common \t\nshort\nown {i}") for i in range(40)]
    rows += [(40, None), (41, ""), (42, "\n\n"), (43, f"{LONG} common\n{LONG} common\r\n{LONG} once"),
             (44, "É" * 39 + "\n" + "É" * 40), (45, "\n".join(f"{LONG} {k}" for k in range(3000)))]
    return rows + [(50 + k, "é" * 40 + "\n" + "É" * 40 + "\n" + "É" * 39) for k in range(6)]


def results(df):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in df.collect()}


def test_repeated_lines_stay_in_the_last_document_only(spark):
    rows = made_up()
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id bigint, key string")
    assert results(drop_repeated_lines(docs)) == by_hand(rows)
    assert results(drop_repeated_lines(docs, shards=3, salts=2)) == by_hand(rows)


def test_repeated_rows_count_once_and_missing_ids_keep_their_lines(spark):
    rows = [(1, f"{LONG}\nx")] * 6 + [(None, f"{LONG}\ny")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == 7 and all(r.n_dropped == 0 for r in got)
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert drop_repeated_lines(empty).count() == 0


def test_deleting_documents_undoes_their_insertion(spark):
    rows = made_up()
    frame = lambda part: spark.createDataFrame(part, "doc_id bigint, text string")
    first, second = rows[:30], rows[30:]
    index = LineIndex(spark)
    index.insert(frame(first))
    index.insert(frame(second))
    assert results(index.drop_repeated(frame(rows))) == by_hand(rows)
    index.delete(frame(second).select("doc_id"))
    assert results(index.drop_repeated(frame(first))) == by_hand(first)


def test_cuckoo_filter_forgets_deleted_keys():
    keys = np.random.default_rng(1).integers(0, 2**64, (5000, 2), dtype=np.uint64)
    held = CuckooFilter.empty(4000)
    assert held.insert(keys[:4000])
    assert held.contains(keys[:4000]).all()
    assert held.contains(keys[4000:]).mean() < 0.01
    held.delete(keys[:2000])
    assert held.contains(keys[2000:4000]).all()
    assert held.contains(keys[:2000]).mean() < 0.01
    assert CuckooFilter.load(held.dump()).contains(keys[2000:4000]).all()
