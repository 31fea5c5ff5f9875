"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import run_dir

# The white space that separates words and is stripped from line ends: space and \t \n \v \f \r.
SPACE = r"\x20\x09-\x0D"


def saved(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps then start from files that every executor can read, so nothing
    is recomputed when an executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator needs, under fixed names; a null text stays null."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def map_texts(docs: DataFrame, schema: str, kernel: Callable[[list, list], dict], slice_bytes: int = 4_000_000) -> DataFrame:
    """Run ``kernel(ids, texts)`` on slices of a (doc_id, text) table.

    The kernel returns one list or array per column of ``schema``. A slice
    holds at most about ``slice_bytes`` of text, so very long documents never pile up.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            start, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text.as_buffer()) if text.is_valid else 0
                if size > slice_bytes or i == len(ids) - 1:
                    out = kernel(ids[start:i + 1], texts.slice(start, i + 1 - start).to_pylist())
                    yield pa.RecordBatch.from_pydict({n: out[n] for n in names}, schema=target)
                    start, size = i + 1, 0

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))
    return docs.mapInArrow(run, schema)


def add_column(df: DataFrame, source: str, name: str, kind: str, kernel: Callable[[list], list]) -> DataFrame:
    """Add ``name`` (replacing a column called so), computed from lists of values of ``source``."""
    from pyspark.sql.pandas.types import to_arrow_type

    df = df.withColumn(name, F.lit(None).cast(kind)) if source.lower() != name.lower() else df
    target, at = to_arrow_type(df.schema[name].dataType), [c.lower() for c in df.columns].index(name.lower())
    read = [c.lower() for c in df.columns].index(source.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                columns = part.columns
                columns[at] = pa.array(kernel(part.column(read).to_pylist()), target)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return df.mapInArrow(run, df.schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most about ``size`` bytes of text, or one text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def bit_marks(keys: DataFrame, column: str, bits: int) -> Broadcast:
    """A bit for each remainder of the whole numbers in ``column``, to leave out most other rows before a shuffle.

    It has the same size for any number of keys; the more bits are set, the more
    rows pass, and the join that follows sorts them out.
    """
    place = f"pmod({column}, {bits})"
    found = (keys.selectExpr(f"shiftright({place}, 6) as at", f"shiftleft(1L, cast({place} % 64 as int)) as bit")
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())
    marks = np.zeros(bits // 64, np.uint64)
    marks[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(marks)


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be among those that :func:`bit_marks` has seen."""
    at = keys & np.int64(64 * len(marks) - 1)
    return (marks[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
