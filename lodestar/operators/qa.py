"""Question-answering data: span validation, context windows, span selection, answer scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import WHITESPACE_RE, strip_ws
from lodestar.operators.relational import running_totals

OFFSET_RE = "^[0-9]+(\\.0)?$"


def parse_offset(c: Column) -> Column:
    """A numeral, optionally followed by '.0', read as an int; anything else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(OFFSET_RE), F.regexp_replace(t, "\\.0$", "").try_cast("int"))


def annotate(qa: DataFrame) -> DataFrame:
    """Trim and cast each annotation row and give the reason it is rejected (NULL if valid)."""
    raw_start = F.col("answer_start")
    start = parse_offset(raw_start)
    ans = strip_ws(F.col("answer"))
    imp = F.col("is_impossible")
    span = F.substring(F.col("context"), start + 1, F.length(ans))
    reason = (F.when(imp.isNull(), "missing_is_impossible")
              .when(raw_start.isNotNull() & start.isNull(), "bad_offset")
              .when(~imp & (ans.isNull() | start.isNull()), "missing_answer")
              .when(~imp & (span != ans), "span_mismatch")
              .when(imp & (ans.isNotNull() | raw_start.isNotNull()), "impossible_with_answer"))
    return qa.select("batch", strip_ws(F.col("question")).alias("question"), "context", ans.alias("answer"),
                     start.alias("answer_start"), imp.alias("is_impossible"), reason.alias("reason"))


def valid_rows(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("reason").isNull()).drop("reason")


def all_rows(annotated: DataFrame) -> DataFrame:
    """Every question; an invalid annotation counts as none."""
    valid = F.col("reason").isNull()
    return annotated.select("batch", "question", "context", *[
        F.when(valid, F.col(c)).alias(c) for c in ("answer", "answer_start", "is_impossible")])


def reject_counts(annotated: DataFrame) -> DataFrame:
    return annotated.groupBy("batch").agg(F.count_if(F.col("reason").isNull()).alias("kept"),
                                          F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def _tokens(c: Column) -> Column:
    return F.regexp_extract_all(c, F.lit("\\S+"), 0)


def examples(valid: DataFrame) -> DataFrame:
    """Distinct rows with an id, context tokens, question tokens and the answer's token span."""
    d = valid.dropDuplicates()
    eid = F.xxhash64("batch", "question", "context", "answer", "answer_start", "is_impossible")
    prefix = F.substring("context", 1, F.coalesce(F.col("answer_start"), F.lit(0)))
    in_token = (F.coalesce(F.col("answer_start"), F.lit(0)) > 0) & ~prefix.rlike("\\s$") & (F.length(prefix) > 0)
    start_tok = F.size(_tokens(prefix)) - F.when(in_token, 1).otherwise(0)
    n_ans = F.size(_tokens(F.coalesce(F.col("answer"), F.lit(""))))
    has = ~F.col("is_impossible") & (n_ans > 0)
    return d.select(eid.alias("example_id"), "batch", "question", "context", "answer", "is_impossible",
                    _tokens("question").alias("q_tokens"), _tokens("context").alias("c_tokens"),
                    F.when(has, start_tok).alias("ans_start"), F.when(has, start_tok + n_ans - 1).alias("ans_end"))


def context_windows(ex: DataFrame, max_len: int = 384, stride: int = 128, max_query: int = 64) -> DataFrame:
    """Each truncated question with overlapping windows of its context tokens.

    A window holds ``max_len - len(question) - 3`` context tokens; windows start
    every ``stride`` tokens until one reaches the end of the context. The
    answer's token span is given relative to the window when it lies inside.
    """
    q = F.slice("q_tokens", 1, max_query)
    budget = F.lit(max_len) - F.size(q) - 3
    n = F.size("c_tokens")
    count = F.when(n <= budget, 1).otherwise(F.ceil((n - budget) / F.lit(stride)).cast("int") + 1)
    w = ex.select("example_id", q.alias("question_tokens"), "c_tokens", budget.alias("budget"), "ans_start",
                  "ans_end", F.explode(F.sequence(F.lit(0), count - 1)).alias("window_no"))
    start = F.col("window_no") * stride
    inside = (F.col("ans_start") >= start) & (F.col("ans_end") < start + F.col("budget"))
    return w.select("example_id", F.col("window_no").cast("int"), start.cast("int").alias("token_start"),
                    "question_tokens", F.slice("c_tokens", start + 1, F.col("budget")).alias("context_tokens"),
                    F.when(inside, F.col("ans_start") - start).cast("int").alias("answer_start_token"),
                    F.when(inside, F.col("ans_end") - start).cast("int").alias("answer_end_token"))


def lexical_scores(windows: DataFrame, reach: int = 3) -> DataFrame:
    """A deterministic stand-in scorer: start and end scores from question words near each token.

    start[i] counts distinct lower-cased question words among the ``reach``
    tokens before i; end[i] among the ``reach`` tokens after i. Null score is 1.
    """
    qset = F.array_distinct(F.transform("question_tokens", lambda t: F.lower(t)))
    low = F.transform("context_tokens", lambda t: F.lower(t))
    n = F.size("context_tokens")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def near(i, lo, ln):
        return F.size(F.array_intersect(F.slice(F.col("low"), F.greatest(i + lo + 1, F.lit(1)), ln), F.col("qset"))) \
            .cast("double")

    base = windows.select("*", qset.alias("qset"), low.alias("low"), idx.alias("idx"))
    return base.select("example_id", "window_no", "token_start", "context_tokens",
                       F.transform("idx", lambda i: near(i, F.lit(-reach), F.least(i, F.lit(reach)))).alias("start_scores"),
                       F.transform("idx", lambda i: near(i, F.lit(1), F.lit(reach))).alias("end_scores"),
                       F.lit(1.0).alias("null_score"))


def _window_best(start_scores, end_scores, max_answer):
    """Best (score, s, e) of one window: max over s of start[s] + max(end[s .. s + max_answer - 1])."""
    st = np.asarray(start_scores, dtype=float)
    en = np.asarray(end_scores, dtype=float)
    n = len(st)
    if n == 0:
        return None
    padded = np.concatenate([en, np.full(max_answer - 1, -np.inf)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, max_answer)[:n]
    off = windows.argmax(axis=1)
    total = st + windows[np.arange(n), off]
    s_best = int(total.argmax())
    return float(total[s_best]), s_best, s_best + int(off[s_best])


def best_span(scores: DataFrame, max_answer: int = 30, null_threshold: float = 0.0) -> DataFrame:
    """Highest start + end score over all windows of a question (end within ``max_answer`` tokens);
    no answer when the null score beats it by more than ``null_threshold``.

    Each window's best span is a vectorised sliding maximum over its scores
    (Arrow batches of windows); the best window per question is one ``max_by``.
    """
    def run(batches):
        for pdf in batches:
            rows = []
            for eid, ts, toks, ns, ss, es in zip(pdf["example_id"], pdf["token_start"], pdf["context_tokens"],
                                                 pdf["null_score"], pdf["start_scores"], pdf["end_scores"]):
                b = _window_best(ss, es, max_answer)
                if b is None:
                    continue
                sc, a, e = b
                rows.append((eid, float(ns), sc, " ".join(toks[a:e + 1]), int(ts) + a, int(ts) + e))
            yield pd.DataFrame(rows, columns=["example_id", "null_score", "score", "text", "start_token",
                                              "end_token"])

    per_window = scores.select("example_id", "token_start", "context_tokens", "null_score", "start_scores",
                               "end_scores").mapInPandas(
        run, "example_id long, null_score double, score double, text string, start_token int, end_token int")
    best = per_window.groupBy("example_id").agg(
        F.max_by(F.struct("score", "text", "start_token", "end_token"),
                 F.struct("score", (-F.col("start_token")).alias("neg_start"))).alias("b"),
        F.max("null_score").alias("null_score"))
    no_answer = F.col("null_score") - F.col("b.score") > F.lit(null_threshold)
    return best.select("example_id", F.col("b.score").alias("score"), "null_score",
                       F.when(no_answer, F.lit("")).otherwise(F.col("b.text")).alias("prediction"),
                       F.when(~no_answer, F.col("b.start_token")).alias("start_token"),
                       F.when(~no_answer, F.col("b.end_token")).alias("end_token"))


ARTICLES = ["a", "an", "the"]
PUNCT_RE = "[!\"#$%&'()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]"


def normalize_answer(c: Column) -> Column:
    """The words of an answer in lower case, without punctuation and the articles a, an and the."""
    words = F.split(F.regexp_replace(F.lower(c), PUNCT_RE, ""), WHITESPACE_RE)
    return F.filter(words, lambda w: (w != "") & ~w.isin(ARTICLES))


def answer_scores(p: Column, g: Column) -> tuple[Column, Column]:
    """Exact match and F1 of two lists of words: shared words, with repeats, against both lengths."""
    shared = F.aggregate(F.array_distinct(p), F.lit(0), lambda total, w: total + F.least(
        F.size(F.filter(p, lambda x: x == w)), F.size(F.filter(g, lambda x: x == w))))
    f1 = F.when((F.size(p) == 0) & (F.size(g) == 0), 1.0).otherwise(2 * shared / (F.size(p) + F.size(g)))
    return (p == g).cast("double"), f1


def best_threshold(answered: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The no-answer threshold at which predictions score best: ``metric, value, threshold``.

    ``answered`` has a row per question: ``prediction``, ``answer`` (NULL is empty)
    and ``score``, how much speaks against answering. At a threshold, questions up
    to it are answered with their prediction, the others with an empty text. From
    one score to the next only the questions of that score change, so running
    totals over the distinct scores give the mean at every threshold. Tried are 0
    and all scores; of equally good ones, the smallest counts.
    """
    words = lambda c: normalize_answer(F.coalesce(c, F.lit("")))
    rows = answered.select("score", words("prediction").alias("p"), words("answer").alias("g"))
    with_answer, without = answer_scores(F.col("p"), F.col("g")), answer_scores(F.array().cast("array<string>"), F.col("g"))
    metrics = ["exact", "f1"]
    scored = rows.select("score", *[x.alias(f"{m}_{kind}") for kind, pair in (("with", with_answer), ("without", without))
                                    for m, x in zip(metrics, pair, strict=True)]).checkpoint()
    base = scored.agg(F.count("*").alias("n"), *[F.sum(f"{m}_without").alias(m) for m in metrics]).first()
    gains = scored.groupBy("score").agg(*[F.sum(F.col(f"{m}_with") - F.col(f"{m}_without")).alias(m) for m in metrics])
    zero = scored.sparkSession.range(1).select(F.lit(0.0).alias("score"), *[F.lit(0.0).alias(m) for m in metrics])
    gains = gains.unionByName(zero).groupBy("score").agg(*[F.sum(m).alias(m) for m in metrics])
    totals = running_totals(gains, [F.col("score")], metrics)
    value = lambda m: 100 * (F.lit(base[m]) + F.col(f"{m}_cum")) / base["n"]
    tried = totals.select("score", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), value(m).alias("value")) for m in metrics])))
    tried = tried.where("value is not null").checkpoint()
    best = tried.groupBy("metric").agg(F.max("value").alias("best"))  # one row for each metric
    return (tried.join(F.broadcast(best), "metric").where(F.col("value") >= F.col("best") - tolerance)
            .groupBy("metric").agg(F.max("best").alias("value"), F.min("score").alias("threshold")))


def qa_metrics(predicted: DataFrame, gold: DataFrame) -> DataFrame:
    """Exact match and token F1 (percent), overall and for answerable and unanswerable questions."""
    j = gold.join(predicted, "example_id", "inner")
    p = normalize_answer(F.coalesce("prediction", F.lit("")))
    g = normalize_answer(F.when(F.col("is_impossible"), F.lit("")).otherwise(F.coalesce("answer", F.lit(""))))
    j = j.select("is_impossible", p.alias("p"), g.alias("g"))
    em, f1 = answer_scores(F.col("p"), F.col("g"))
    scored = j.select(F.when(F.col("is_impossible"), "unanswerable").otherwise("answerable").alias("subset"),
                      em.alias("em"), f1.alias("f1"))
    agg = scored.rollup("subset").agg((F.avg("em") * 100).alias("exact"), (F.avg("f1") * 100).alias("f1"),
                                      F.count(F.lit(1)).alias("questions"), F.grouping("subset").alias("gr"))
    return agg.select(F.when(F.col("gr") == 1, "overall").otherwise(F.col("subset")).alias("subset"),
                      "exact", "f1", "questions")
