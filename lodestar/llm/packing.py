"""Packing token sequences into training windows by best-fit decreasing.

Overlong documents are first cut into full windows; what is left of them is a
piece like any short document. Pieces are placed from the longest to the
shortest, each into the open window with the least room that still holds it. A
segment tree over the remaining room of the open windows finds that window.

Pieces are dealt at random into groups of about the same number, however many
there are. A group is packed by itself, so nothing but its last few windows
stays partly empty.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import id_and_text, saved, text_slices
from lodestar.llm.word_encoder import WordEncoder, definition


class OpenWindows:
    """Windows by the room that is left in them, under a segment tree that tells where there are any."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.by_room = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, some: int) -> None:
        at = self.leaves + room
        while at and self.any[at] != some:
            self.any[at] = some
            if not some and self.any[at ^ 1]:
                break
            at //= 2

    def add(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._mark(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least room for ``length`` tokens: its number and room."""
        at = self.leaves + length
        if not self.any[at]:
            while at > 1 and (at & 1 or not self.any[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at + (not self.any[2 * at])
        room = at - self.leaves
        window = self.by_room[room].pop()
        if not self.by_room[room]:
            self._mark(room, 0)
        return window, room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; none may be longer than ``capacity``."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, n = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.take(length)
        if found is None:
            found = n, capacity
            n += 1
        window, room = found
        windows[i], offsets[i] = window, capacity - room
        if room > length:
            opened.add(window, room - length)
    return windows, offsets


def cut_texts(docs: DataFrame, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text",
              tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode whole texts and cut those over ``capacity`` tokens into full windows and a rest.

    Returns and saves ``piece, doc_id, start, length, doc_tokens, ids_crc32, token_ids``:
    a number for each piece, its place in the document's tokens, the CRC-32 of
    its ids as little-endian unsigned 32-bit integers, and the ids in this form.
    Every text ends with ``end_id``; a null or empty one is only that. Repeated
    rows and rows without an id are texts like any other. Tokenizer as in
    :func:`lodestar.llm.token_records.write_tokens`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(definition(tokenizer)))  # one vocabulary: fixed size
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(),
             "ids_crc32": pa.int64(), "token_ids": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, ends = shared.value.encode(part.column(1))
            data = np.insert(ids, ends[1:], end_id).astype("<u4").tobytes()
            ends, rows = (ends + np.arange(len(ends))).tolist(), []
            for doc_id, begin, end in zip(part.column(0).to_pylist(), ends, ends[1:], strict=False):
                for start in range(begin, end, capacity):
                    stop = min(end, start + capacity)
                    piece = data[4 * start:4 * stop]
                    rows.append((doc_id, start - begin, stop - start, end - begin, zlib.crc32(piece), piece))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)],
                                             [*kinds])

    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    pieces = texts.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, token_ids binary")
    return saved(pieces.select(F.monotonically_increasing_id().alias("piece"), "*"), "pieces")


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group: int = 20_000) -> DataFrame:
    """Place saved pieces (``piece, length`` and any other columns) in sequences of at most ``capacity`` tokens.

    Adds ``sequence_id, offset, padded_length``. A sequence whose tokens number a
    power of two needs no padding; others are padded to ``capacity``.
    ``group``: about how many pieces one task packs at a time.
    """
    groups = max(1, math.ceil(pieces.count() / group))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        windows, offsets = best_fit(rows["length"].to_numpy(np.int64), capacity)
        filled = np.bincount(windows, rows["length"]).astype(np.int64)[windows]
        return rows.drop(columns="_group").assign(
            sequence_id=(int(rows["_group"].iloc[0]) << 32) + windows, offset=offsets,
            padded_length=np.where(filled & (filled - 1), capacity, filled))

    return (pieces.withColumn("_group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
            .groupBy("_group").applyInPandas(place, schema + ", sequence_id bigint, offset bigint, padded_length bigint"))


def pack_texts(docs: DataFrame, capacity: int = 4096, **options) -> DataFrame:
    """Cut and pack whole texts: one row for each piece, without its ids. Options as for :func:`cut_texts`."""
    return pack_pieces(cut_texts(docs, capacity, **options).drop("token_ids"), capacity)


def sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, token_ids``, ids as little-endian unsigned 32-bit integers."""
    parts = pieces.select("piece", "token_ids").join(packed.select("piece", "sequence_id", "offset"), "piece")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return parts.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"])).alias("token_ids"))
