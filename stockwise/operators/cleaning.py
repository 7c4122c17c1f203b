"""Schema and value cleanup of landed extracts.

Operations whose output schema depends on the data (decoding date columns,
dropping empty columns) make one aggregate pass over all columns together; only
that single profile row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.functions.dates import duration_of, epoch_to_timestamp, flexible_date, starts_like_epoch

PROTOCOL_MARKERS = ("__metadata", "__deferred")
# Share of non-NULL values that must look like epoch text before a column is decoded (strictly more).
EPOCH_SHARE = 0.8


def quoted(name: str) -> Column:
    """Column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def _flat_fields(dtype: T.StructType, path: list[str]) -> list[tuple[list[str], T.DataType]]:
    out = []
    for f in dtype.fields:
        if isinstance(f.dataType, T.StructType):
            out.extend(_flat_fields(f.dataType, path + [f.name]))
        else:
            out.append((path + [f.name], f.dataType))
    return out


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested objects become columns named by their path (``__metadata.id``), to any depth."""
    cols = []
    for path, _ in _flat_fields(df.schema, []):
        expr = quoted(path[0])
        for part in path[1:]:
            expr = expr.getField(part)
        cols.append(expr.alias(sep.join(path)))
    return df.select(*cols)


def protocol_columns(columns: Iterable[str], markers: Sequence[str] = PROTOCOL_MARKERS) -> list[str]:
    return [c for c in columns if any(m in c for m in markers)]


def drop_protocol_columns(df: DataFrame, markers: Sequence[str] = PROTOCOL_MARKERS) -> DataFrame:
    """Drops every column whose name contains ``__metadata`` or ``__deferred``."""
    drop = set(protocol_columns(df.columns, markers))
    return df.select(*[quoted(c) for c in df.columns if c not in drop])


def drop_listed_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drops the listed columns that exist (exact names); absent names are ignored."""
    drop = set(names)
    return df.select(*[quoted(c) for c in df.columns if c not in drop])


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def empty_to_null(df: DataFrame) -> DataFrame:
    """``''`` becomes NULL in every string column; spaces are kept."""
    strings = set(_string_columns(df))
    return df.select(*[F.nullif(quoted(c), F.lit("")).alias(c) if c in strings else quoted(c)
                       for c in df.columns])


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Empty strings become NULL, then columns that are entirely NULL are dropped.

    A frame with no rows keeps all its columns.
    """
    cleaned = empty_to_null(df)
    counts = cleaned.agg(F.count(F.lit(1)).alias("__rows"),
                         *[F.count(quoted(c)).alias(f"__n{i}") for i, c in enumerate(cleaned.columns)]).first()
    if counts["__rows"] == 0:
        return cleaned
    keep = [c for i, c in enumerate(cleaned.columns) if counts[f"__n{i}"] > 0]
    return cleaned.select(*[quoted(c) for c in keep])


def epoch_counts(df: DataFrame) -> list[Column]:
    """Aggregates that :func:`mostly_epoch` decides from: per string column, its values and those like ``/Date(``."""
    aggs = []
    for i, c in enumerate(_string_columns(df)):
        aggs.append(F.count(quoted(c)).alias(f"__n{i}"))
        aggs.append(F.count_if(starts_like_epoch(quoted(c))).alias(f"__e{i}"))
    return aggs


def mostly_epoch(df: DataFrame, counts: Mapping[str, int], share: float = EPOCH_SHARE) -> list[str]:
    """String columns where strictly more than ``share`` of non-NULL values start with ``/Date(``."""
    # Compare as exact fractions: e / n > share, with share as written (0.8 is 4/5).
    ratio = Fraction(str(share))
    picked = []
    for i, c in enumerate(_string_columns(df)):
        n, e = counts[f"__n{i}"], counts[f"__e{i}"]
        if n and e * ratio.denominator > ratio.numerator * n:
            picked.append(c)
    return picked


def epoch_columns(df: DataFrame, share: float = EPOCH_SHARE) -> list[str]:
    """String columns that mostly hold epoch text, found by one pass over the rows."""
    aggs = epoch_counts(df)
    return mostly_epoch(df, df.agg(*aggs).first().asDict(), share) if aggs else []


def checkpoint_and_decode(df: DataFrame, share: float = EPOCH_SHARE) -> tuple[DataFrame, list[str]]:
    """Checkpoint the rows, count epoch text while they are written, and decode the columns that mostly hold it.

    The rows are computed once and not read again to find the columns.
    """
    aggs = epoch_counts(df)
    if not aggs:
        return df.checkpoint(), []
    seen = Observation()
    kept = df.observe(seen, *aggs).checkpoint()
    columns = mostly_epoch(df, seen.get, share)
    return decode_epoch_columns(kept, columns), columns


def decode_epoch_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Decode the named columns from ``/Date(ms)/`` text; other values become NULL."""
    chosen = set(columns)
    return df.select(*[epoch_to_timestamp(quoted(c)).alias(c) if c in chosen else quoted(c)
                       for c in df.columns])


def decode_epoch_dates(df: DataFrame, share: float = EPOCH_SHARE) -> tuple[DataFrame, list[str]]:
    """Decode every string column that mostly holds epoch text; returns the frame and those columns."""
    columns = epoch_columns(df, share)
    return decode_epoch_columns(df, columns), columns


def parse_suffix_dates(df: DataFrame, suffix: str = "Date") -> DataFrame:
    """Parse string columns named ``*Date``: epoch text, else ISO date text, else NULL."""
    return df.select(*[flexible_date(quoted(c)).alias(c)
                       if c.endswith(suffix) and isinstance(df.schema[c].dataType, T.StringType) else quoted(c)
                       for c in df.columns])


def time_columns(columns: Iterable[str]) -> list[str]:
    """Columns named ``*Time`` but not ``*DateTime``."""
    return [c for c in columns if c.endswith("Time") and not c.endswith("DateTime")]


def parse_time_durations(df: DataFrame) -> DataFrame:
    """Adds ``<name>_td`` for every ``*Time`` column holding ``PT..H..M..S`` text."""
    added = [duration_of(quoted(c)).alias(f"{c}_td") for c in time_columns(df.columns)
             if isinstance(df.schema[c].dataType, T.StringType) and f"{c}_td" not in df.columns]
    return df.select("*", *added)


def _as_timestamp(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return quoted(name).cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return quoted(name).cast("timestamp_ntz")
    return flexible_date(quoted(name))


def _as_duration(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, T.DayTimeIntervalType):
        return quoted(name)
    return duration_of(quoted(name))


def combine_date_time(df: DataFrame) -> DataFrame:
    """Adds ``XDateTime`` = ``XDate`` + ``XTime`` where both exist; an existing column is never overwritten."""
    present = set(df.columns)
    added = []
    for c in df.columns:
        if not c.endswith("Date"):
            continue
        stem = c[: -len("Date")]
        time_col, target = f"{stem}Time", f"{stem}DateTime"
        if time_col in present and target not in present:
            added.append((_as_timestamp(df, c) + _as_duration(df, time_col)).alias(target))
    return df.select("*", *added)


def prepare_staging(df: DataFrame, share: float = EPOCH_SHARE) -> tuple[DataFrame, list[str]]:
    """Standard cleanup: flatten, drop protocol columns, decode epoch-text columns."""
    flat = drop_protocol_columns(flatten_nested(df))
    return decode_epoch_dates(flat, share)
