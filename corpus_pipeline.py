"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before
has kept. Stages are written to shared storage and read again, so a stopped
run loses one stage at most. All stages take empty tables, null texts, which are
kept as long as nothing speaks against them, and further columns. Rows without an
id are judged by their toxicity only. A row that is there several times comes out
of the near-duplicate stage once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import byte_bpe, decontaminate, line_dedup, near_dedup, toxicity
from lodestar.llm.common import saved
from lodestar.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    labels = read_table(spark, data_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    model = toxicity.fit(docs, labels)
    return toxicity.score_texts(docs, model, score_col="_toxicity").where(F.col("_toxicity") < threshold).drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share; each such line stays in the last one."""
    kept = (line_dedup.drop_repeated_lines(docs).where("n_dropped > 0").dropDuplicates(["doc_id", "text_hash"])
            .select("doc_id", "text_hash", F.col("text").alias("_kept")))
    kept = saved(kept, "shortened-texts")
    joined = docs.join(kept, (docs["doc_id"] == kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"]), "left")
    text = F.coalesce("_kept", docs["text"]).alias("text")
    length = lambda c: F.when(F.col("_kept").isNull(), docs[c]).otherwise(F.char_length("_kept")).cast(docs.schema[c].dataType)
    return joined.select([text if c == "text" else length(c).alias(c) if c == "n_chars" else docs[c] for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, and one row of it."""
    found = saved(near_dedup.near_duplicates(docs).groupBy("doc_id")
                  .agg(F.count("*").alias("n_rows"), F.min("component_id").alias("component_id"))
                  .where("doc_id != component_id or n_rows > 1 and doc_id is not null"), "copies")
    again = (docs.join(found.where("doc_id = component_id"), "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min_by(F.struct(docs.columns), F.coalesce("text", F.lit(""))).alias("row")).select("row.*"))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns).unionByName(again)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontaminate.find_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(saved(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents: ``doc_id, n_tokens, token_ids``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
