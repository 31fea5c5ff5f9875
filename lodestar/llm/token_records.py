r"""Token ids in length-delimited binary records, with an index for shuffled reads.

A file is a row of records, all little-endian:

    length of the body      unsigned 64 bits
    checksum of the length  unsigned 32 bits
    body                    document id (signed 64 bits), 1 if there is an id (8 bits),
                            bytes for each token id, 2 or 4 (8 bits), the token ids
    checksum of the body    unsigned 32 bits
    a newline

Checksums are CRC-32, rotated and moved by a constant, so that a checksum over
data that holds checksums stays meaningful. Documents lie in ascending order of
their ids, over all files in the order of their names. The index says where each
record begins and how many tokens come before it.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.common import id_and_text, saved, text_slices
from lodestar.llm.word_encoder import WordEncoder, definition

HEAD, BODY = "<QI", "<qBB"
INDEX = "file string, offset bigint, length bigint, doc_id bigint, start_in_file bigint, n_tokens bigint, ids_crc32 bigint"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def pack(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """A record without its newline; ``ids`` holds ``width`` bytes for each token id."""
    body = struct.pack(BODY, doc_id or 0, doc_id is not None, width) + ids
    length = struct.pack("<Q", len(body))
    return length + struct.pack("<I", masked(length)) + body + struct.pack("<I", masked(body))


def unpack(data: memoryview, at: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and end of the record at ``at``; ValueError if a checksum is wrong."""
    length, check = struct.unpack_from(HEAD, data, at)
    begin = at + struct.calcsize(HEAD)
    if masked(bytes(data[at:at + 8])) != check:
        raise ValueError(f"damaged record length at byte {at}")
    body = bytes(data[begin:begin + length])
    if len(body) != length or masked(body) != struct.unpack_from("<I", data, begin + length)[0]:
        raise ValueError(f"damaged record at byte {at}")
    doc_id, has_id, width = struct.unpack_from(BODY, body)
    return doc_id if has_id else None, np.frombuffer(body, f"<u{width}", offset=struct.calcsize(BODY)), begin + length + 5


def write_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None, end_id: int = 2, file_bytes: int = 32_000_000) -> None:
    """Encode whole texts and write them to record files in the new folder ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file whose tokens do not
    span white space; by default the 49k word vocabulary in ``TOKENIZER_DIR``.
    Every document ends with ``end_id``; a null or empty text is only that.
    Rows without an id come first, repeated rows follow each other.
    ``file_bytes``: about how many bytes of text go into one file, so that any
    reader can hold a whole file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(definition(tokenizer)))  # one vocabulary: fixed size

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for part in text_slices(batches):
            ids, ends = encoder.encode(part.column(1))
            width = ids.dtype.itemsize
            data, end, cuts = ids.tobytes(), end_id.to_bytes(width, "little"), (ends * width).tolist()
            out = [pack(i, data[a:b] + end, width)
                   for i, a, b in zip(part.column(0).to_pylist(), cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, math.ceil(size / file_bytes))
    # The text writer puts any bytes into files, with a newline after each row.
    order = ["doc_id", F.xxhash64("text")]  # many rows without an id still go to many files
    (texts.repartitionByRange(files, *order).sortWithinPartitions(*order).mapInArrow(records, "value binary")
     .select(F.col("value").cast("string")).write.text(path))


def index_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read record files and check them: ``file, offset, length, doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before; ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers. Saved as a table,
    this is the index for reading documents in any order.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data, at, total, rows = memoryview(value.as_buffer()), 0, 0, []
                while at < len(data):
                    doc_id, ids, end = unpack(data, at)
                    rows.append((name, at, end - at, doc_id, total, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    total += len(ids)
                    at = end
                columns = zip(*rows, strict=True) if rows else [()] * 7
                kinds = [pa.string(), *[pa.int64()] * 6]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 [x.split()[0] for x in INDEX.split(", ")])

    found = saved(spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(scan, INDEX), "token-index")
    # One row for each file, so a single task orders them.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = (found.groupBy("file").agg(F.sum("n_tokens").alias("n"))
              .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return found.join(starts, "file").select("file", "offset", "length", "doc_id",
                                             (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def read_document(data: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of one record, cut out of its file by the index's ``offset`` and ``length``."""
    return unpack(memoryview(data))[:2]
