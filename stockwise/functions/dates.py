"""Date and time expressions for ERP text values.

All results are zone-less (``timestamp_ntz``): epoch text is turned into a
timestamp by adding milliseconds to 1970-01-01 00:00, never through the session
time zone. Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch text as the API sends it: /Date(<signed ms>)/ or /Date(<ms>+hhmm)/; the suffix is ignored.
EPOCH_TEXT = r"^/Date\((-?[0-9]{1,18})([+-][0-9]{4})?\)/\z"
EPOCH_PREFIX = "/Date("
# ISO-8601 time of day or duration, such as PT13H05M09S.
DURATION_TEXT = r"^PT([0-9]{1,9})H([0-9]{1,9})M([0-9]{1,9})S\z"
# Plain date text accepted as a fallback: YYYY-MM-DD, optionally followed by HH:MM:SS.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Milliseconds of 0001-01-01 00:00 and 9999-12-31 23:59:59.999; outside this range an epoch is NULL.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def _epoch_zero() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(text: Column | str) -> Column:
    """Signed milliseconds of ``/Date(ms)/`` text; NULL for any other value or an out-of-range one."""
    text = _col(text)
    digits = F.regexp_extract(text, EPOCH_TEXT, 1)
    ms = F.when(text.rlike(EPOCH_TEXT), digits.cast("long"))
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)


def epoch_to_timestamp(text: Column | str) -> Column:
    """``/Date(ms)/`` text as a zone-less timestamp, ms after 1970-01-01 00:00.

    A column already decoded, as staging tables have it, is returned as it is. Any
    other type fails when rows are read.
    """
    text = _col(text)
    kind = F.typeof(text)
    wrong = F.raise_error(F.concat(F.lit("epoch text or a timestamp expected, not "), kind)).cast("timestamp_ntz")
    return (
        F.when(kind == "string", F.timestamp_add("MILLISECOND", epoch_millis(text), _epoch_zero()))
        .when(kind.isin("timestamp_ntz", "timestamp", "date", "void"), text.try_cast("timestamp_ntz"))
        .otherwise(wrong)
    )


def epoch_to_date(text: Column | str) -> Column:
    """Calendar day of ``/Date(ms)/`` text, counted from 1970-01-01 with no zone."""
    return F.to_date(epoch_to_timestamp(text))


def starts_like_epoch(text: Column | str) -> Column:
    """True when the value begins with ``/Date(`` (case-sensitive)."""
    return _col(text).startswith(EPOCH_PREFIX)


def iso_text_to_timestamp(text: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as a zone-less timestamp; NULL otherwise."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("timestamp_ntz"))


def flexible_date(text: Column | str) -> Column:
    """Epoch text first, then plain ISO date text, else NULL."""
    text = _col(text)
    return F.when(text.rlike(EPOCH_TEXT), epoch_to_timestamp(text)).otherwise(iso_text_to_timestamp(text))


def duration_of(text: Column | str) -> Column:
    """``PT<h>H<m>M<s>S`` as a day-to-second interval; NULL for any other form."""
    text = _col(text)
    ok = text.rlike(DURATION_TEXT)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(text, DURATION_TEXT, i).cast("long"))

    seconds = part(1) * 3600 + part(2) * 60 + part(3)
    return F.when(ok, F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")))


def fiscal_year(day: Column | str, start_month: int = 4) -> Column:
    """Fiscal year that starts in ``start_month``, labelled by the calendar year it starts in."""
    return F.year(F.add_months(_col(day), -(start_month - 1)))


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: Monday is day 0, ISO weeks, full English names."""
    day = _col(day)
    weekday = F.weekday(day)
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "day_of_week": weekday,
        "week_of_year": F.weekofyear(day),
        "day_name": F.date_format(day, "EEEE"),
        "month_name": F.date_format(day, "MMMM"),
        "is_weekend": F.when(weekday >= 5, F.lit(1)).otherwise(F.lit(0)),
    }
