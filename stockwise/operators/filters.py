"""Row filters shared by the models: text ranges, blank tests, exact codes, as-of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions.text import is_blank

# Half-open range of sales organisations whose headers are extracted, compared as text.
SALES_ORG_LOW = "7500"
SALES_ORG_HIGH = "7600"


def text_range(c: Column | str, low: str, high: str) -> Column:
    """``low <= c < high`` by code point; NULL fails (a filter drops NULL), and the range reaches the scan."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(low)) & (c < F.lit(high))


def org_range_filter(df: DataFrame, low: str = SALES_ORG_LOW, high: str = SALES_ORG_HIGH,
                     column: str = "SalesOrganization") -> DataFrame:
    """Rows whose sales organisation lies in the half-open text range."""
    return df.filter(text_range(column, low, high))


def blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, empty or only spaces."""
    return df.filter(is_blank(column))


def code_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Exact, case-sensitive match; NULL never matches."""
    return df.filter(F.col(column) == F.lit(value))


def is_false(c: Column | str) -> Column:
    """True only for a false flag; NULL fails in a filter, and the test reaches the scan."""
    c = F.col(c) if isinstance(c, str) else c
    return c == F.lit(False)


def on_or_after(day: Column | str, as_of: dt.date) -> Column:
    """Day is ``as_of`` or later; NULL fails."""
    day = F.col(day) if isinstance(day, str) else day
    return F.coalesce(day >= F.lit(as_of), F.lit(False))
