"""Tables handed over as CSV, JSON or wide series files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV = {"header": True, "lineSep": "\n", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
ABSENT = " no value "  # what an unquoted empty cell is read as before it becomes NULL


def write_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write text columns as CSV with a header; NULL is an empty cell, an empty text a quoted one.

    White space is kept, and cells with line breaks, commas or quotes are
    quoted. A file with line breaks in its cells is read by one task, hence the
    bound on its rows.
    """
    df.write.options(**CSV, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files that ``write_csv`` wrote, each value unchanged."""
    return spark.read.options(**CSV, multiLine=True, nullValue=ABSENT, mode="FAILFAST").schema(schema).csv(path)


def read_paper_files(spark: SparkSession, path: str) -> DataFrame:
    """Papers from one JSON file each, in folders ``source=<name>``; ``file`` tells where a paper was read."""
    schema = ("paper_id string, title string, abstract string, publish_time string, "
              "body_text array<struct<section: string, text: string>>, source string")
    return spark.read.schema(schema).json(path).select("*", "_metadata.file_path").withColumnRenamed("file_path", "file")


def read_ragged_series(spark: SparkSession, path: str) -> DataFrame:
    """Series from CSV files with one line each, a name and then its values: ``series_id, values``.

    Lines may have any number of cells, so there is no common schema; they are
    read whole and cut here. Empty cells are left out, also those that fill
    short lines up. A header line in each file is skipped. Names and values may be
    quoted; names have no line breaks. Folders ``column=value`` give more columns.
    """
    # No line holds this separator, so a line is a single cell, but headers are still left out.
    lines = spark.read.options(header=True, sep="\u0001", quote="", maxColumns=1, enforceSchema=True).schema("line string").csv(path)
    name = F.regexp_extract("line", r'^("(?:[^"]|"")*+"|[^,]*+)', 1)
    cells = F.split(F.replace(F.substring("line", F.length(name) + 2, F.length("line")), F.lit('"'), F.lit("")), ",")
    values = F.transform(F.filter(F.transform(cells, lambda c: F.trim(c)), lambda c: c != ""), lambda c: c.cast("double"))
    bare = F.when(F.startswith(name, F.lit('"')), F.replace(F.substring(name, F.lit(2), F.length(name) - 2), F.lit('""'), F.lit('"')))
    return lines.where("line is not null").select(
        F.coalesce(bare, name).alias("series_id"), values.alias("values"), *[c for c in lines.columns if c != "line"])
