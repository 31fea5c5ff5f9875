"""The corpus operators applied to the standard tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (byte_bpe, decontaminate, language_id, line_dedup, near_dedup, packing, quality, sharding,
                          spelling, token_records, toxicity, warc, whitening)
from lodestar.llm.common import saved
from lodestar.session import run_dir
from lodestar.sources import read_table


def _fold(parts: int):
    """A document's part of the data, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"))
    return byte_bpe.decode_tokens(encoded).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses as repeated ones, and a digest of what is kept."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 over word pairs; the first of each is kept."""
    found = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the document and host rules; a document's source is its host."""
    return quality.apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(_fold(3) != 1))
    return toxicity.score_texts(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def byte_balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """A shard and a place in it for every document, with shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(_fold(5) != 0))
    return language_id.predict_languages(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or with other numbers, names or units."""
    return decontaminate.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = run_dir(spark, "page-archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")
    return warc.read_archives(spark, path).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to record files and list what the files hold."""
    path = run_dir(spark, "token-files")
    token_records.write_tokens(read_table(spark, data_dir, "documents"), path)
    return token_records.index_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, fitted on the different ones."""
    vectors = whitening.whole_vectors(read_table(spark, data_dir, "embeddings"))
    model = whitening.fit(vectors)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (whitening.whiten(vectors, model)
            .select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    explained[F.col("_at")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of at most 4,096 tokens."""
    return packing.pack_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "padded_length")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every common word of the documents with the more frequent word that it is a variant of."""
    words = saved(spelling.count_words(read_table(spark, data_dir, "documents")), "words")
    return spelling.group_variants(words)
