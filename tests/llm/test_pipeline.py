import os

import pytest

import corpus_pipeline

LINE = "This invented line stands in many of the documents of this test."
ITEM = "A train leaves at 8 and Anna walks 12 km while the train waits 8 minutes before it goes on to Berlin."


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Small tables made up for the test; toxic texts are those with the word 'slur'."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [f"plain text {k} about {k * 7} things and {k % 13} more of them {chr(97 + k % 26) * 5}" for k in range(120)]
    texts += [f"slur slur you slur {k} slur of a slur" for k in range(60)]
    docs = [(k, t) for k, t in enumerate(texts)]
    docs += [(1000 + k, f"{LINE}\nown words {k * k} of number {k} {'xyz'[k % 3] * 9}") for k in range(6)]
    docs += [(2000, "one text that is there three times in this table"), (2001, None), (2002, ""), (None, "no id"), (None, None)]
    docs += [docs[-5]] * 2 + [(1003, f"{LINE}\nown words 9 of number 3 xxxxxxxxx")] * 2
    docs += [(3000, "words before it " + ITEM), (3001, "the same long copy of a text with many words in it"),
             (3002, "the same long copy of a text with many words in it")]
    spark.createDataFrame([(t, i, "x", len(t or "")) for i, t in docs], "text string, doc_id bigint, label string, n_chars bigint").write.parquet(
        os.path.join(folder, "documents.parquet"))
    labels = {i: int("slur" in (t or "")) for i, t in docs if i is not None}
    spark.createDataFrame([*labels.items()], "doc_id bigint, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_every_stage_takes_effect_and_repeats_come_out_once(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        if name == "byte-level BPE":
            break
        before, columns = docs.count(), docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, data_dir), "test-stage")
        assert docs.columns == columns
        kept[name] = (before, docs.count())
    assert kept["toxicity"] == (198, 138) and kept["line dedup"] == (138, 138)
    rows = docs.collect()
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert len(ids) == len({*ids}) and {2000, 2001, 2002, 3001} < {*ids} and not {3000, 3002} & {*ids}
    assert sorted(r.text or "" for r in rows if r.doc_id is None) == ["", "no id"]
    assert sorted(r.doc_id for r in rows if LINE in (r.text or "")) == [1005]
    assert all(r.n_chars == len(r.text or "") for r in rows)
    tokens = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted((r.doc_id or -1) for r in tokens) == sorted((r.doc_id or -1) for r in rows)


def test_stages_take_empty_tables(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, data_dir).count() == 0
