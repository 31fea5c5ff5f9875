"""Toxicity scores from character n-grams weighted by naive Bayes.

Texts are described by the character n-grams that they contain. Each n-gram's
feature is scaled by its naive Bayes log-count ratio, the log of how much more
often it occurs in toxic texts than in others; a logistic regression learns
the weights of the scaled features from labelled texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import add_column, id_and_text, map_texts, saved

ORDERS = (4, 5)  # lengths of the n-grams
BUCKETS = 2**20


def ngrams(text: str | None) -> np.ndarray:
    """Hash buckets of all character n-grams of a text in lower case, white space as one blank each."""
    chars = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    found = []
    for n in ORDERS:
        out = np.full(max(0, len(chars) - n + 1), n, np.uint64)
        for k in range(n if len(out) else 0):
            out = (out + chars[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(32)
        found.append(out & np.uint64(BUCKETS - 1))
    return np.concatenate(found).astype(np.int64)


class ToxicityModel:
    """A weight for each bucket and an intercept."""

    def __init__(self, buckets: list[int], weights: list[float], intercept: float):
        self.weights, self.intercept = np.zeros(BUCKETS, np.float32), intercept
        self.weights[buckets] = weights

    def score(self, text: str | None) -> float:
        found = ngrams(text)
        held = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[held].sum(), -50, 50))))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_rows: int = 20_000, min_deviations: float = 5.0,
        smoothing: float = 1.0, penalty: float = 1e-3) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ids ``labels`` marks with 1 (toxic) or 0.

    At most ``max_rows`` labelled rows are used, chosen by a hash of their ids,
    so the model costs the same at any size. All n-grams get a weight whose
    shares in the two classes differ by ``min_deviations`` standard deviations at
    least. ``penalty`` is the L2 regularisation; both classes weigh the same.
    Null ids and labels are ignored, and of several labels of a document the
    smallest counts. Without labels of both kinds, every text gets the share of
    toxic labels (0 without labels).
    """
    chosen = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
              .where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # At most max_rows small rows are broadcast, so the texts need no shuffle.
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")

    def present(rows, texts):
        return {"label": rows, "found": [np.unique(ngrams(t)).astype(np.int32) for t in texts]}

    seen = saved(map_texts(texts.select("label", "text"), "label int, found array<int>", present), "toxicity-sample")
    totals = {r["label"]: r["count"] for r in seen.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        share = toxic / max(1, toxic + other)
        return ToxicityModel([], [], float(np.log(max(share, 1e-20) / max(1 - share, 1e-20))))

    # Presence in toxic and in other texts. Only clear differences count, for an n-gram that is rare in both
    # kinds looks telling by chance, and many such would let the regression learn the sample by heart.
    counts = (seen.select("label", F.explode("found").alias("bucket")).groupBy("bucket")
              .agg(F.sum("label").alias("p"), F.sum(1 - F.col("label")).alias("q")))
    p, q = F.col("p") / toxic, F.col("q") / other
    both = (F.col("p") + F.col("q")) / (toxic + other)
    clear = F.abs(p - q) / F.sqrt(F.greatest(both * (1 - both), F.lit(1e-9)) * (1 / toxic + 1 / other))
    ratio = (F.log((F.col("p") + smoothing) / (toxic + 2 * smoothing))
             - F.log((F.col("q") + smoothing) / (other + 2 * smoothing)))
    top = (counts.withColumn("ratio", ratio).withColumn("clear", clear).where(F.col("clear") >= min_deviations)
           .orderBy("bucket").collect())  # at most BUCKETS rows

    names, ratios = [str(r["bucket"]) for r in top], [r["ratio"] for r in top]
    buckets = F.array(*[F.lit(r["bucket"]) for r in top])
    rows = seen.select("label", F.array_intersect("found", buckets).cast("array<string>").alias("words"),
                       F.when(F.col("label") == 1, other / toxic).otherwise(1.0).alias("weight"))
    steps = [CountVectorizerModel.from_vocabulary(names, inputCol="words", outputCol="present", minTF=1.0),
             ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="scaled"),
             LogisticRegression(featuresCol="scaled", labelCol="label", weightCol="weight",
                                standardization=False, regParam=penalty, maxIter=100)]
    model = Pipeline(stages=steps).fit(rows).stages[-1]
    weights = model.coefficients.toArray() * np.array(ratios)
    return ToxicityModel([r["bucket"] for r in top], weights.tolist(), float(model.intercept))


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add each whole text's probability of being toxic; null and empty texts get that of a text without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per bucket: fixed size
    return add_column(docs, text_col, score_col, "double", lambda texts: [shared.value.score(t) for t in texts])
