"""Landed extracts: one Parquet table per ERP entity, read with its declared schema.

A declared schema means the read never infers types, prunes to the columns a plan
uses, and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.schemas import LANDED


def landed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed extract (``stock_lines``, ``sales_orders``, ...) with its declared schema.

    A file that can't be read fails the job, also where the session is set to skip such files.
    """
    if name not in LANDED:
        raise KeyError(f"unknown landed extract: {name}")
    reader = spark.read.schema(LANDED[name]).options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    return reader.parquet(landed_path(source_dir, name))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored staging table or model: its latest committed version."""
    from stockwise.sinks.tables import read_latest

    return read_latest(spark, path, fmt)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, max_connections: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a staging table kept in a database, split into ranges of a numeric column.

    With ``partition_column`` and its bounds, ``max_connections`` tasks each read one
    range; without them the table is read by a single task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", int(lower))
                  .option("upperBound", int(upper)).option("numPartitions", int(max_connections)))
    return reader.load()


def without_metadata(df: DataFrame) -> DataFrame:
    """The extract without its ``__metadata`` protocol object."""
    return df.drop("__metadata")
