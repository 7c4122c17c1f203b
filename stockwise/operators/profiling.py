"""Column profiles and SQL type choices, each computed in one aggregate over all columns.

The aggregate's single row is turned into one row per column with ``explode``
inside Spark, so nothing but the final, column-sized result is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.functions.dates import starts_like_epoch
from stockwise.operators.cleaning import quoted
from stockwise.sinks.tables import sql_type_by_name

# Text width rule of the length-based mapper: longest value plus a margin, at least a floor.
LENGTH_MARGIN = 20
LENGTH_FLOOR = 50
WIDTH_IF_ALL_NULL = 70
WIDTH_LIMIT = 1000


def _text(df: DataFrame, name: str) -> Column:
    c = quoted(name)
    return c if isinstance(df.schema[name].dataType, T.StringType) else c.cast("string")


def _rows(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    exploded = one_row.select(F.explode(F.array(*structs)).alias("r"))
    return exploded.select("r.*")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: non-NULL count, share of ``/Date(`` values, longest text, whether all NULL."""
    aggs = []
    for i, c in enumerate(df.columns):
        text = _text(df, c)
        aggs += [F.count(quoted(c)).alias(f"n{i}"), F.count_if(starts_like_epoch(text)).alias(f"e{i}"),
                 F.max(F.length(text)).alias(f"l{i}")]
    one = df.agg(*aggs)
    structs = []
    for i, c in enumerate(df.columns):
        n = F.col(f"n{i}")
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            n.cast("bigint").alias("non_null"),
            F.when(n > 0, F.col(f"e{i}") / n).cast("double").alias("date_share"),
            F.col(f"l{i}").cast("int").alias("max_length"),
            (n == 0).alias("all_null"),
        ))
    return _rows(one, structs)


def infer_types_by_name(df: DataFrame) -> DataFrame:
    """SQL type per column from its Spark type and name, with counts of text longer than its width."""
    choices = [(c, i + 1, *sql_type_by_name(c, df.schema[c].dataType)) for i, c in enumerate(df.columns)]
    aggs = []
    for j, (c, _, _, width) in enumerate(choices):
        if width is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"t{j}"))
        else:
            aggs.append(F.count_if(F.length(_text(df, c)) > width).alias(f"t{j}"))
    one = df.agg(*aggs)
    structs = [F.struct(
        F.lit(c).alias("column_name"), F.lit(pos).cast("int").alias("position"),
        F.lit(sql_type).alias("sql_type"), F.lit(width).cast("int").alias("width"),
        F.col(f"t{j}").cast("bigint").alias("too_long"),
    ) for j, (c, pos, sql_type, width) in enumerate(choices)]
    return _rows(one, structs)


def _fixed_type(dtype: T.DataType) -> str | None:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "DATETIME"
    if isinstance(dtype, T.BooleanType):
        return "BIT"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "BIGINT"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "FLOAT"
    return None


def infer_types_by_length(df: DataFrame) -> DataFrame:
    """SQL type per column; text width is the longest value plus a margin, unbounded past a limit."""
    aggs = [F.max(F.length(_text(df, c))).alias(f"l{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    structs = []
    for i, c in enumerate(df.columns):
        fixed = _fixed_type(df.schema[c].dataType)
        if fixed:
            sql_type, width = F.lit(fixed), F.lit(None).cast("int")
        else:
            longest = F.col(f"l{i}")
            raw = F.when(longest.isNull(), F.lit(WIDTH_IF_ALL_NULL)).otherwise(
                F.greatest(F.lit(LENGTH_FLOOR), longest + LENGTH_MARGIN))
            width = F.when(raw <= WIDTH_LIMIT, raw).cast("int")
            sql_type = F.when(raw <= WIDTH_LIMIT, F.concat(F.lit("VARCHAR("), raw.cast("string"), F.lit(")"))
                              ).otherwise(F.lit("VARCHAR(MAX)"))
        structs.append(F.struct(F.lit(c).alias("column_name"), sql_type.alias("sql_type"), width.alias("width")))
    return _rows(one, structs)
