import random

from lodestar.llm import language_id, toxicity

# Words of two languages and insults, made up for these tests.
SYLLABLES = {"xa": ["ka", "lo", "mi", "ru", "te"], "yb": ["sch", "unt", "erg", "ich", "ott"]}
INSULTS = ["blarghead", "snotwort"]


def words(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n)]


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    rng, rows = random.Random(1), []
    for i in range(600):
        text = words(rng, rng.choice(["xa", "yb"]), rng.randint(5, 300))
        if i % 5 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        rows.append((i, " ".join(text), int(i % 5 == 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, toxicity string")
    model = toxicity.fit(docs, docs.where("doc_id % 3 != 1"))
    scored = toxicity.score_texts(docs.where("doc_id % 3 = 1"), model).collect()
    right = [(r.toxicity >= 0.7) == bool(r.toxic) for r in scored]
    assert sum(right) / len(right) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id bigint, text string")
    assert all(0 <= r.toxicity < 0.7 for r in toxicity.score_texts(odd, model).collect())
    none = toxicity.fit(docs, docs.where("toxic = 0"))
    assert none.score("blarghead") < 0.01


def test_languages_of_held_out_and_switching_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, lang, rng.randint(3, 120))), lang) for i in range(200) for lang in [["xa", "yb"][i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, "xa"), (901, "12 !", None)], "doc_id bigint, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 5 != 0"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_languages(docs, model).collect()}
    assert got[900] == got[901] == ("und", 0.0)
    held_out = [got[i][0] == lang for i, _, lang in rows if i % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.97
    mixed = words(rng, "xa", 30) + words(rng, "yb", 30)
    labels = model.marginals(model.words([" ".join(mixed)]))[0].argmax(1)
    assert sum(labels[:30] == 0) >= 28 and sum(labels[30:] == 1) >= 28
    assert language_id.fit(docs.limit(0)) is None
    assert language_id.predict_languages(docs.where("doc_id < 2"), None).first().lang_pred == "und"
