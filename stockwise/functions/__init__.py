"""Column expressions built from Spark's built-in functions only."""

from stockwise.functions.dates import (
    calendar_columns,
    duration_of,
    epoch_millis,
    epoch_to_date,
    epoch_to_timestamp,
    fiscal_year,
    flexible_date,
    iso_text_to_timestamp,
    starts_like_epoch,
)
from stockwise.functions.quantities import committed_else_ordered, to_quantity, wide, zero_if_null
from stockwise.functions.text import is_blank, prefix, scrub

__all__ = [
    "calendar_columns", "committed_else_ordered", "duration_of",
    "epoch_millis", "epoch_to_date", "epoch_to_timestamp", "fiscal_year", "flexible_date",
    "is_blank", "iso_text_to_timestamp", "prefix", "scrub",
    "starts_like_epoch", "to_quantity", "wide", "zero_if_null",
]
