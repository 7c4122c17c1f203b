"""Delimited text files with a header, such as the product hierarchy sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The hierarchy sheet is UTF-8 text with ';' between fields and a header line.
SHEET_SEPARATOR = ";"


def read_delimited_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = SHEET_SEPARATOR,
                       header: bool = True) -> DataFrame:
    """Read delimited UTF-8 text with a declared schema; spaces are kept, empty fields are NULL."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def write_delimited_csv(df: DataFrame, path: str, sep: str = SHEET_SEPARATOR) -> None:
    """Write ``df`` as one delimited UTF-8 file with a header; NULL becomes an empty field."""
    (df.coalesce(1).write.mode("errorifexists")
     .option("sep", sep).option("header", True).option("encoding", "UTF-8")
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
