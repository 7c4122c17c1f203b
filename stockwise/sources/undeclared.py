"""Entities whose columns nobody declared: JSON pages become flat, typed tables.

Pages are parsed to Spark's VARIANT type. One aggregate over all records merges what they
hold into a schema, so a field counts on whatever page it appears, and a second read gives
every record that schema. Nested objects become columns named by their path.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.operators.cleaning import checkpoint_and_decode, flatten_nested, quoted
from stockwise.session import checkpoint_root, run_concurrently, table_root
from stockwise.sinks.tables import replace_table
from stockwise.sources.odata import ENVELOPE, RESULTS

REPORT = "entity_name string, column_name string, column_type string, value_count bigint, record_count bigint"


def page_records(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Every record of the pages under ``path`` as one VARIANT column ``record``.

    A damaged page fails the read, and so does one without the envelope. ``multi_line``
    reads one page per file; otherwise each line is a page.
    """
    pages = spark.read.option("wholetext", multi_line).text(path).filter(F.trim("value") != "")
    results = F.try_variant_get(F.parse_json("value"), f"$.{ENVELOPE}.{RESULTS}", "array<variant>")
    missing = F.raise_error(F.lit("page without the d.results envelope")).cast("array<variant>")
    return pages.select(F.explode(F.coalesce(results, missing)).alias("record"))


def _usable(dtype: T.DataType) -> T.DataType | None:
    """The type without fields that are NULL everywhere; values of mixed types are kept as text."""
    if isinstance(dtype, T.NullType):
        return None
    if isinstance(dtype, T.VariantType):
        return T.StringType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_usable(dtype.elementType) or T.StringType())
    if isinstance(dtype, T.StructType):
        fields = [T.StructField(f.name, kind) for f in dtype.fields if (kind := _usable(f.dataType)) is not None]
        return T.StructType(fields) if fields else None
    return dtype


def found_schema(records: DataFrame) -> T.StructType | None:
    """The merged schema of VARIANT records, or None if no record holds a value."""
    merged = records.agg(F.schema_of_variant_agg("record")).first()[0]
    # Objects are written OBJECT<...>; text in backticks is a field's name.
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], merged or "VOID")
    schema = _usable(T.DataType.fromDDL(ddl))
    if schema is not None and not isinstance(schema, T.StructType):
        raise ValueError(f"records are no objects but {merged}")
    return schema


def read_undeclared_pages(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame | None:
    """All records under ``path`` as flat columns, or None if no record holds a value."""
    records = page_records(spark, path, multi_line)
    schema = found_schema(records)
    if schema is None:
        return None
    return flatten_nested(records.select(F.col("record").cast(schema).alias("record")).select("record.*"))


def load_undeclared(spark: SparkSession, pages: Mapping[str, str], target_dir: str | None = None) -> DataFrame:
    """Store each entity of ``pages`` (name to folder of JSON pages) as the table ``RAW_<name>``.

    Text columns that mostly hold epoch dates become times. Returns one row per entity and
    column found: its type, and in how many of the records it has a value. Values are
    counted while the rows are written, not by a pass of their own.
    """
    root = (target_dir or table_root(spark)).rstrip("/")
    checkpoint_root(spark)

    def load(name: str) -> list[tuple[str, str, str, int, int]]:
        flat = read_undeclared_pages(spark, pages[name])
        if flat is None:
            return []
        seen = Observation()
        counts = [F.count(quoted(c)).alias(f"n{i}") for i, c in enumerate(flat.columns)]
        typed, _ = checkpoint_and_decode(flat.observe(seen, F.count(F.lit(1)).alias("records"), *counts))
        replace_table(typed, f"{root}/RAW_{name}")
        return [(name, c, kind, seen.get[f"n{i}"], seen.get["records"]) for i, (c, kind) in enumerate(typed.dtypes)]

    found = run_concurrently([partial(load, name) for name in pages])
    return spark.createDataFrame([row for rows in found for row in rows], REPORT)
