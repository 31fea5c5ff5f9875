import pyarrow as pa
import pytest

from lodestar.operators import pretraining as pt
from lodestar.operators import qa


def test_offsets_and_validity(spark):
    rows = [("b", "q", "red fox", "fox", "4", False), ("b", "q", "red fox", "fox", "3", False),
            ("b", "q", "red fox", "fox ", " 4.0 ", False), ("b", "q", "red fox", None, None, True),
            ("b", "q", "red fox", "fox", None, True), ("b", "q", "red fox", "fox", "4", None),
            ("b", "q", "red fox", "fox", "4.5", False)]
    df = spark.createDataFrame(rows, "batch string, question string, context string, answer string, "
                                     "answer_start string, is_impossible boolean")
    got = [r.reason for r in qa.annotate(df).collect()]
    assert got == [None, "span_mismatch", None, None, "impossible_with_answer", "missing_is_impossible",
                   "bad_offset"]


def test_windows_cover_the_context(spark):
    ctx = " ".join(f"w{i}" for i in range(1000))
    df = spark.createDataFrame([("b", "what is w500", ctx, "w500", str(ctx.index("w500 ")), False)],
                               "batch string, question string, context string, answer string, "
                               "answer_start string, is_impossible boolean")
    ex = qa.examples(qa.valid_rows(qa.annotate(df)))
    w = qa.context_windows(ex, max_len=100, stride=40, max_query=10).orderBy("window_no").collect()
    budget = 100 - 3 - 3
    assert w[0].token_start == 0 and len(w[0].context_tokens) == budget
    assert w[-1].token_start + len(w[-1].context_tokens) == 1000
    assert all(b.token_start - a.token_start == 40 for a, b in zip(w, w[1:]))
    hits = [x for x in w if x.answer_start_token is not None]
    assert hits and all(x.context_tokens[x.answer_start_token] == "w500" for x in hits)


def test_metrics_small_case(spark):
    pred = spark.createDataFrame([(1, "The Fox"), (2, ""), (3, "red dog")], "example_id long, prediction string")
    gold = spark.createDataFrame([(1, "fox", False), (2, None, True), (3, "red fox", False)],
                                 "example_id long, answer string, is_impossible boolean")
    rows = {r.subset: r for r in qa.qa_metrics(pred, gold).collect()}
    assert rows["overall"].exact == pytest.approx(200 / 3)
    assert rows["answerable"].f1 == pytest.approx(75.0)
    assert rows["unanswerable"].exact == pytest.approx(100.0)


def test_window_best_matches_brute_force():
    import numpy as np
    rng = np.random.default_rng(5)
    for _ in range(200):
        n = int(rng.integers(1, 60))
        st, en = rng.normal(size=n), rng.normal(size=n)
        best = max((st[s] + en[e], s, e) for s in range(n) for e in range(s, min(n, s + 7)))
        got = qa._window_best(st, en, 7)
        assert got[0] == pytest.approx(best[0]) and got[1] == best[1] and got[2] == best[2]


def test_examples_leave_document_by_document(spark, monkeypatch):
    docs = spark.createDataFrame([(f"d{i}", [["a", "b"], ["c"]]) for i in range(50)], "doc_id string, sentences array<array<string>>")
    kept = {}
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: kept.update(run=run) or self)
    pt.pretraining_examples(docs, copies=2)
    batch = pa.RecordBatch.from_pylist([{"doc_id": r.doc_id, "sentences": r.sentences} for r in docs.collect()])
    assert [b.num_rows for b in kept["run"](iter([batch]))] == [1] * 100
