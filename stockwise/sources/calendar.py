"""Date range source and the calendar dimension built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.dates import calendar_columns, fiscal_year

# Default span of the calendar dimension, both ends included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2040, 12, 31)


def date_range(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, spread over Spark's default parallelism."""
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                   fiscal_start_month: int = 4) -> DataFrame:
    """The 12-column calendar: timestamp and date, calendar parts, names, weekend flag, fiscal year."""
    days = date_range(spark, start, end)
    attrs = calendar_columns(F.col("date"))
    return days.select(
        F.col("date").cast("timestamp_ntz").alias("date"),
        F.col("date").alias("date_short"),
        *[c.alias(n) for n, c in attrs.items()],
        fiscal_year(F.col("date"), fiscal_start_month).alias("fiscal_year"),
    )
