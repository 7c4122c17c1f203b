"""Ordering, positions, samples and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.session import checkpoint_root


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` without gathering them into one partition.

    The sorted rows are checkpointed once (to the session's checkpoint folder), then
    each range partition's row count gives its starting offset; only one row per
    partition meets in a single task.
    """
    checkpoint_root(df.sparkSession)
    # A unique last sort key lets the range partitioner split a sort key shared by many rows; such rows
    # are equal in every sort column, so their relative order is free.
    tagged = df.select("*", F.monotonically_increasing_id().alias("__tie"))
    sorted_rows = tagged.orderBy(*order, F.col("__tie")).select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__id"),
    ).checkpoint(eager=True)
    sizes = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    offsets = sizes.select(
        "__part", "__first",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "__part")
    position = F.coalesce(F.col("__before"), F.lit(0)) + (F.col("__id") - F.col("__first")) + 1
    return numbered.select(*df.columns, position.cast("bigint").alias(name)).orderBy(name)


def first_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; ``n = 0`` gives the schema and no rows."""
    return df.orderBy(*order).limit(int(n))


def after_cursor(df: DataFrame, keys: Sequence[str], cursor: Sequence[object]) -> DataFrame:
    """Rows whose key tuple is strictly greater than ``cursor``, compared left to right."""
    cond = None
    for i in range(len(keys) - 1, -1, -1):
        step = F.col(keys[i]) > F.lit(cursor[i])
        if cond is not None:
            step = step | ((F.col(keys[i]) == F.lit(cursor[i])) & cond)
        cond = step
    return df.filter(F.coalesce(cond, F.lit(False)))


def top_n_after_cursor(df: DataFrame, keys: Sequence[str], cursor: Sequence[object], n: int) -> DataFrame:
    """One keyset page: the ``n`` smallest keys after ``cursor``."""
    return first_n(after_cursor(df, keys, cursor), [F.col(k) for k in keys], n)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name in the first batch's column order; missing columns become NULL."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def with_key(columns: Sequence[str], key: str) -> list[str]:
    """The listed columns in order, then ``key`` when it was not listed."""
    cols = list(dict.fromkeys(columns))
    return cols if key in cols else [*cols, key]
