"""Reading input tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.session import checkpoint_root


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder, with options of the Parquet writer, and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    Every call writes a new folder, so runs never see each other's tables.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str) -> Column:
    """Hash that tells apart rows sharing an id but not a text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


LOWEST_ID = -(2**63)
DOC_KEY, TEXT_KEY = "__doc_key", "__text_key"


def with_keys(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the two columns that name a document in joins; a null id counts as the lowest one."""
    return docs.withColumns({DOC_KEY: F.coalesce(F.col(doc_id), F.lit(LOWEST_ID)), TEXT_KEY: text_key(text)})


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the held-out part: crc32 of the id's text modulo ``parts`` equals ``part``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def byte_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and its row boundaries (length rows + 1)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]
