"""Quality rules for documents and for the hosts that they come from.

A document is measured by simple counts, which the base rules judge. Hosts are
judged by the share of their documents that break any rule. As a host with few
documents says little, its share is shrunk towards that of all hosts: the
shares are taken to follow a beta distribution, fitted to the hosts by its
moments. Documents of hosts that fail go too.

Everything runs as Spark SQL expressions, without Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import SPACE, saved

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # words


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts of each whole text: ``doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Words are split at ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words that lie in a
    window of eight words found twice or more in the text. A null text has none
    of anything.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Each step names what later steps use more than once, so that it is computed once.
    words = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
        F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "").alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]")).alias("lines"))
    hashed = words.select(
        "doc_id", "host", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("windows", F.when(
        F.size("hashes") > WINDOW, F.transform(F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1),
                                               lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))))
    # Sorting brings equal windows together; texts without any need no sorting.
    pairs = windows.withColumn("pairs", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    same = lambda p, k: F.coalesce(p["w"] == F.get("pairs", k)["w"], F.lit(False))
    starts = pairs.withColumn("starts", F.array_sort(F.transform(
        F.filter("pairs", lambda p, k: same(p, k - 1) | same(p, k + 1)), lambda p: p["i"])))
    # Each repeated window covers its words, less those that the one before covers.
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"])
    return starts.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def judge_hosts(measured: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Verdicts on hosts from ``host`` and ``broken`` (does the document break a rule?).

    Returns ``host, n_docs, n_broken, share, host_failed``. ``share`` is the mean
    of the host's failure rate under the beta prior. Rows without a host are left out.
    """
    hosts = (measured.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("broken").cast("bigint")).alias("n_broken")))
    rate = F.col("n_broken") / F.col("n_docs")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean = mean or 0.0
    # Moments of a beta distribution; equal rates everywhere make a strong prior, bounded here.
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread else 1000.0
    share = (F.col("n_broken") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("share", share).withColumn("host_failed", F.col("share") > max_share)


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                min_words: int = 20, max_repeat_percent: int = 30, max_symbol_percent: int = 10,
                max_share: float = 0.5) -> DataFrame:
    """Judge documents by their own counts and by their hosts: the measures, ``base_failed``, ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or too many repeated ones.
    For its host, a document also breaks a rule with too many symbols.
    Documents without a host are judged by the base rules alone. Repeated rows
    each count for their host.
    """
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    measured = saved(measure(docs, id_col, text_col, host_col).withColumn("base_failed", base_failed)
                     .withColumn("broken", F.col("base_failed") | (
                         100 * F.col("n_symbols") > max_symbol_percent * F.col("word_chars"))), "document-measures")
    failed = judge_hosts(measured, max_share).where("host_failed").select("host", "host_failed")
    return (measured.join(failed, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("host_failed").isNull()).drop("host_failed", "broken"))
