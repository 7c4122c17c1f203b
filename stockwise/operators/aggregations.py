"""Aggregates: conditional buckets, first/latest row per key, uniqueness checks.

Every aggregate here is a declarative Spark aggregate, so Spark combines map-side
before the shuffle: a key holding a large share of the rows is reduced to one
partial row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_sum(match: Column, quantity: Column) -> Column:
    """Sum of ``quantity`` over matching rows: 0 with no match, NULL when every match is NULL."""
    return F.when(F.count_if(match) > 0, F.sum(F.when(match, quantity))).otherwise(F.lit(0))


def sum_or_zero(quantity: Column) -> Column:
    """Sum ignoring NULLs, 0 when nothing adds."""
    return F.coalesce(F.sum(quantity), F.lit(0))


def _order_key(columns: Sequence[str], nulls_last: bool) -> Column:
    parts: list[Column] = []
    for c in columns:
        if nulls_last:
            parts.append(F.col(c).isNull())
        parts.append(F.col(c))
    return F.struct(*parts)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  nulls_last: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first in ascending ``order`` (NULLs last by default).

    Uses ``min_by`` over a struct rather than a window, so a hot key is reduced
    map-side instead of being sorted in one task. Ties in ``order`` must not occur.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(payload, _order_key(order, nulls_last)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in columns])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (a list of column expressions)."""
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(payload, F.struct(*order)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in columns])


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``row_count`` and ``distinct_keys`` (keys with no NULL part) in one aggregate."""
    all_set = F.lit(True)
    for k in keys:
        all_set = all_set & F.col(k).isNotNull()
    key = F.struct(*[F.col(k) for k in keys])
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.when(all_set, key)).alias("distinct_keys"),
        F.count_if(~all_set).alias("null_keys"),
    )
