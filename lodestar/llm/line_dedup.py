"""Line deduplication that documents can join and leave.

A :class:`LineIndex` keeps, for every long line, exact references to the
documents that hold it. From their counts follow the *repeated* lines. Cuckoo
filters, one per shard of the key space, hold the repeated lines' fingerprints;
unlike Bloom filters they support removal, so deleting documents undoes exactly
what inserting them did. Looking lines up, the filter of a shard sorts out
nearly all lines that occur in few documents, and the exact counts decide
about the rest.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import id_and_text, map_texts, saved

STRIPPED = b" \t\n\x0b\x0c\r"
SLOTS = 4  # fingerprints in a bucket


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends and with A-Z in lower case."""
    return line.strip(STRIPPED).lower()


def _digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit digest for each line, None for lines whose key has under ``min_chars`` code points."""
    keys = map(line_key, (text or "").encode().split(b"\n"))
    return [xxhash.xxh3_128_digest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in keys]


class CuckooFilter:
    """16-bit fingerprints in two possible buckets of four; false positives, no false negatives."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def empty(cls, n_keys: int) -> CuckooFilter:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, n_keys) / (SLOTS * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def load(cls, blob: bytes) -> CuckooFilter:
        return cls(np.frombuffer(blob, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of digests given as rows of two 64-bit numbers."""
        mask = np.uint64(len(self.table) - 1)
        prints = (digests[:, 1] >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = digests[:, 1] & mask
        return prints, first.astype(np.int64), (first ^ self._step(prints) & mask).astype(np.int64)

    @staticmethod
    def _step(prints: np.ndarray) -> np.ndarray:
        return prints.astype(np.uint64) * np.uint64(0x5BD1E995) >> np.uint64(5)

    def contains(self, digests: np.ndarray) -> np.ndarray:
        prints, a, b = self._places(digests)
        return (self.table[a] == prints[:, None]).any(1) | (self.table[b] == prints[:, None]).any(1)

    def insert(self, digests: np.ndarray) -> bool:
        """Add all keys; False if the table is too full, after which it must be built anew, larger."""
        mask, rng = len(self.table) - 1, random.Random(7)
        for fingerprint, *places in zip(*(x.tolist() for x in self._places(digests)), strict=True):
            at = next((p for p in places if (self.table[p] == 0).any()), places[0])
            for _ in range(500):
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = fingerprint
                    break
                slot = rng.randrange(SLOTS)
                self.table[at, slot], fingerprint = fingerprint, int(self.table[at, slot])
                at ^= int(self._step(np.array([fingerprint], np.uint16))[0]) & mask
            else:
                return False
        return True

    def delete(self, digests: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for fingerprint, *places in zip(*(x.tolist() for x in self._places(digests)), strict=True):
            for at in places:
                held = np.flatnonzero(self.table[at] == fingerprint)
                if len(held):
                    self.table[at, held[0]] = 0
                    break


def _numbers(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def _updated_filter(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard: its old filter (if any), all repeated keys, and which of them came or went."""
    old = [b for b in rows["filter"] if b is not None]
    now = rows["key"][rows["change"] >= 0]
    came, went = rows["key"][rows["change"] == 1], rows["key"][rows["change"] == -1]
    table = CuckooFilter.load(old[0]) if old else None
    fits = table is not None and len(now) <= 0.9 * table.table.size
    if fits:
        table.delete(_numbers(went))
        fits = table.insert(_numbers(came))
    size = len(now)
    while not fits:
        table = CuckooFilter.empty(size)
        fits = table.insert(_numbers(now))
        size = 2 * size + SLOTS
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "filter": [table.dump()]})


class LineIndex:
    """References, counts and filters of the lines of a changing set of documents.

    ``min_chars``: shorter lines (in code points of their key) are never dropped.
    ``min_docs``: a line is repeated from this number of different documents on.
    ``shards``: filters; raise it so that a filter stays within some megabytes.
    ``salts``: tasks among which the documents that hold lines of one shard are
    spread, so that a line found in a large part of all documents stays harmless.
    """

    def __init__(self, spark, min_chars: int = 40, min_docs: int = 5, shards: int = 64, salts: int = 8):
        self.min_chars, self.min_docs, self.shards, self.salts = min_chars, min_docs, shards, salts
        self.refs: DataFrame | None = None
        self.repeated = spark.createDataFrame([], "key binary, n_docs bigint, last_doc bigint")
        self.filters = spark.createDataFrame([], "shard int, filter binary")

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Add documents; a document is its id, so repeated rows of an id count once."""
        low, shards = self.min_chars, self.shards

        def refs(ids, texts):
            rows = [(i, k) for i, text in zip(ids, texts, strict=True) if i is not None
                    for k in {*_digests(text, low)} - {None}]
            return {"key": [k for _, k in rows], "doc_id": [i for i, _ in rows],
                    "shard": [int.from_bytes(k[:4], "big") % shards for _, k in rows]}

        new = saved(map_texts(id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint")),
                              "key binary, doc_id bigint, shard int", refs), "line-refs")
        self._change(new if self.refs is None else self.refs.unionByName(new))

    def delete(self, ids: DataFrame) -> None:
        """Remove the documents whose ids are in the first column of ``ids``."""
        gone = ids.select(F.col(ids.columns[0]).cast("bigint").alias("doc_id"))
        self._change(saved(self.refs.join(gone, "doc_id", "left_anti").select(self.refs.columns), "line-refs"))

    def _change(self, refs: DataFrame) -> None:
        before = self.repeated.select("key", F.lit(1).alias("old"))
        after = saved(refs.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"),
                                              F.max("doc_id").alias("last_doc"))
                      .where(F.col("n_docs") >= self.min_docs), "repeated-lines")
        changes = (after.select("key", F.lit(1).alias("new")).join(before, "key", "full")
                   .select("key", (F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))).alias("change"),
                           F.expr(f"cast(conv(hex(substring(key, 1, 4)), 16, 10) as bigint) % {self.shards}")
                           .cast("int").alias("shard")))
        parts = (changes.withColumn("filter", F.lit(None).cast("binary"))
                 .unionByName(self.filters, allowMissingColumns=True))
        self.filters = saved(parts.groupBy("shard").applyInPandas(_updated_filter, "shard int, filter binary"),
                             "line-filters")
        self.refs, self.repeated = refs, after

    def _found(self) -> DataFrame:
        """References that pass their shard's filter; each partition meets a filter before its references."""
        salted = self.filters.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1))))
        refs = self.refs.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(self.salts)).cast("int"))
        rows = salted.unionByName(refs, allowMissingColumns=True).select("shard", "salt", "filter", "key", "doc_id")

        def look_up(batches):
            table = None
            for batch in batches:
                is_filter = np.asarray(batch.column("filter").is_valid())
                at = [*np.flatnonzero(is_filter), batch.num_rows]
                for begin, end in zip([-1, *at[:-1]], at, strict=True):
                    if begin >= 0:
                        table = CuckooFilter.load(batch.column("filter")[int(begin)].as_py())
                    part = batch.slice(int(begin) + 1, int(end) - int(begin) - 1)
                    if part.num_rows and table is not None:
                        # A shard without repeated lines has no filter; its rows meet another one's, and the
                        # exact counts sort them out.
                        held = table.contains(_numbers(part.column("key").to_pylist()))
                        yield part.select(["key", "doc_id"]).filter(pa.array(held))

        return (rows.repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("filter").isNull())
                .mapInArrow(look_up, "key binary, doc_id bigint"))

    def drop_repeated(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Texts of indexed documents without repeated lines, which stay in the largest id that holds them.

        Returns ``doc_id, n_lines, n_dropped, text, text_hash``; other lines are
        joined by a newline, and the hash is Spark's ``xxhash64`` of the text as it
        was. Repeated rows give repeated results. A null text counts as one empty line. Documents that were not
        inserted, or have no id, keep all their lines.
        """
        drops = (self._found().join(self.repeated, "key").where("doc_id < last_doc")
                 .groupBy("doc_id").agg(F.collect_set("key").alias("gone")))
        texts = (id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
                 .withColumn("text_hash", F.xxhash64("text")))
        low = self.min_chars

        def keep(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    part, rows = batch.slice(start, 500), []
                    for text, gone in zip(*(part.column(c).to_pylist() for c in ("text", "gone")), strict=True):
                        lines = (text or "").split("\n")
                        if gone:
                            gone = set(gone)
                            kept = [x for x, k in zip(lines, _digests(text, low), strict=True) if k not in gone]
                        else:
                            kept = lines
                        rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), *(pa.array(x, t) for x, t in zip(
                            zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)), part.column("text_hash")],
                        ["doc_id", "n_lines", "n_dropped", "text", "text_hash"])

        return (texts.join(drops, "doc_id", "left")
                .mapInArrow(keep, "doc_id bigint, n_lines bigint, n_dropped bigint, text string, text_hash bigint"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Index all documents and drop their repeated lines, as :meth:`LineIndex.drop_repeated` returns it."""
    index = LineIndex(docs.sparkSession, **options)
    index.insert(docs, id_col, text_col)
    return index.drop_repeated(docs, id_col, text_col)
