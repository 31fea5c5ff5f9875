"""Web archives: writing WARC files and reading them back, damaged ones too.

Every record is a gzip member of its own, so a damaged one spoils no other.
Payloads that occur again are written once; the other records *revisit* the
first. The reader checks each record's framing and digest. Where a check fails,
it searches for the next valid gzip member or version line, goes on from there
and reports the bytes in between as quarantined.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.common import saved

END = b"\r\n\r\n"
NOTHING = gzip.compress(b"", mtime=0)  # stands between records; readers unpack it to no bytes
MAGIC = b"\x1f\x8b\x08"
NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
RECORD = ("file string, offset bigint, length bigint, problem string, record_type string, record_id string, "
          "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary")


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; a revisit names its response and leaves the payload out."""
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if uri is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20]+", "%20", uri)
    if refers_to:
        head |= {"WARC-Refers-To": f"<{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"WARC-Payload-Digest": f"sha256:{digest}", "X-Payload-Length": str(len(payload)), "Content-Type": "text/html",
             "Content-Length": str(0 if refers_to else len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + (b"" if refers_to else payload) + END, 5, mtime=0)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                   min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row to new files in the folder ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is the response and the others revisit it. A null
    payload is empty. Rows that share an id and payload are all responses if the
    id is the smallest; so are rows without an id.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(uri_col).cast("string").alias("uri"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Saved first, as this table is mostly small: then Spark need not shuffle the payloads for the join.
    repeated = saved(rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                     .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
                     .select("digest", "first"), "repeated-payloads")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                found = []
                for r in batch.slice(start, 200).to_pylist():
                    first = r["first"] if r["first"] is not None and r["id"] not in (None, r["first"]) else None
                    found.append(record_bytes(_urn(r["id"]), r["uri"], r["payload"].encode(), r["digest"],
                                              None if first is None else _urn(first), date))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])

    # The text writer puts any bytes into files, with a separator after each row.
    (rows.join(repeated, "digest", "left").mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", NOTHING.decode("latin-1")).text(path))


def _urn(number: int | None) -> str:
    return f"urn:page:{'' if number is None else number}"


def _unpack(data: memoryview, at: int) -> tuple[bytes, int]:
    """A gzip member's content and end; raises zlib.error or EOFError if it is damaged."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            raise EOFError("the gzip member is cut off")
        chunk = data[at:at + 65536]
        parts.append(member.decompress(chunk))
        at += len(chunk)
    return b"".join(parts), at - len(member.unused_data)


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record at a version line, and its end; raises ValueError if a check fails."""
    head_end = data.find(END, at)
    if not re.match(rb"WARC/1\.[01]\r\n", data[at:at + 10]) or head_end < 0:
        raise ValueError("no record header")
    head = dict(line.split(": ", 1) for line in data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    length = head.get("Content-Length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    begin, end = head_end + 4, head_end + 4 + int(length)
    if data[end:end + 4] != END:
        raise ValueError("the content length is wrong")
    payload, kind = data[begin:end], head.get("WARC-Type")
    digest = head.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None
    if kind != "revisit":
        found = hashlib.sha256(payload).hexdigest()
        if digest not in (None, found):
            raise ValueError("the payload digest is wrong")
        digest = found
    bare = lambda name: head[name].strip("<>") if name in head else None
    size = head.get("X-Payload-Length", "") if kind == "revisit" else str(len(payload))
    return {"record_type": kind, "record_id": bare("WARC-Record-ID"), "target_uri": head.get("WARC-Target-URI"),
            "refers_to": bare("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(size) if size.isdecimal() else None,
            "payload": None if kind == "revisit" else payload}, end + 4


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, packed or plain, and the byte gaps between them, which have a ``problem``."""
    view, at, gap, problem = memoryview(data), 0, None, ""
    while at < len(data):
        try:
            if data[at:at + 3] == MAGIC:
                content, end = _unpack(view, at)
                found, inner = [], 0
                while inner < len(content):
                    record, inner = _parse(content, inner)
                    found.append(record)
            else:
                record, end = _parse(data, at)
                found = [record]
        except (ValueError, EOFError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            following = NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in found:
            yield record | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives in a folder: the columns of ``RECORD``.

    Gaps have a ``problem`` and no record columns. A revisit has the digest and
    size of the payload that it stands for. Empty files hold nothing.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(RECORD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for record in salvage(data.as_py()):
                    rows.append(record | {"file": name})
                    size += record["length"]
                    if size > 1_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORD)
