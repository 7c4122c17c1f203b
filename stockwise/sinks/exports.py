"""Delimited bulk-load exports.

Files are written by Spark tasks in parallel, one or more per partition; a row
limit per file bounds each file for bulk loaders. Values holding the separator, a
quote or a line break are quoted so that they read back intact. An export goes to
a folder that must not exist yet; :func:`export_folder` names a fresh one per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.functions.text import scrub

SEPARATOR = "|"


def export_folder(root: str, name: str) -> str:
    """A fresh folder for one run of an export: ``<root>/<name>/run=<id>``."""
    return f"{root.rstrip('/')}/{name}/run={uuid.uuid4().hex}"


def _csv_writer(df: DataFrame, header: bool, chunk_size: int | None):
    writer = (
        df.write.mode("errorifexists")
        .option("sep", SEPARATOR)
        .option("header", header)
        .option("encoding", "UTF-8")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
    )
    if chunk_size:
        writer = writer.option("maxRecordsPerFile", int(chunk_size))
    return writer


def delimited_export(df: DataFrame, path: str) -> None:
    """Pipe-separated UTF-8 files with a header; NULL and '' are both written as an empty field."""
    _csv_writer(df, header=True, chunk_size=None).option("emptyValue", "").option("nullValue", "").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool,
                   empty_as_null: bool = True) -> DataFrame:
    """Read pipe-separated files back with a declared schema, spaces kept.

    With ``empty_as_null=False`` an empty field reads as ``''``; that is exact for
    scrubbed exports, which never hold NULL.
    """
    reader = (
        spark.read.schema(schema)
        .option("sep", SEPARATOR)
        .option("header", header)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    rows = reader.csv(path)
    if not empty_as_null:
        rows = rows.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])
    return rows


def scrub_all(df: DataFrame) -> DataFrame:
    """Every column as text with NULL as '' and each CR or LF as one space."""
    return df.select(*[scrub(F.col(f"`{c}`").cast("string")).alias(c) for c in df.columns])


def sanitized_bulk_export(df: DataFrame, path: str, chunk_size: int | None = None) -> None:
    """Headerless pipe-separated files of the scrubbed rows; '' is written as an empty field."""
    _csv_writer(scrub_all(df), header=False, chunk_size=chunk_size).option("emptyValue", "").csv(path)


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def exported_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of an export: its name and number of lines."""
    lines = spark.read.text(path).select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"))
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_rows"))
