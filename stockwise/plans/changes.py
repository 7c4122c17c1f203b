"""Differences between two full loads of a keyed table.

Change times can't show that a record was removed at the source. Two loads can: a key that only
the older one has is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.cleaning import quoted
from stockwise.sinks.tables import latest_version_path, replace_table


def compare_loads(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """One row per key that differs: ``<key>, ChangeType, ChangedColumns``.

    ``ChangeType`` is 'added', 'removed' or 'changed', and ``ChangedColumns`` names the older load's
    columns whose values differ, in its order; NULL equals NULL. Of rows that share a key the
    greatest counts, so repeats and row order change nothing. Each side is reduced and
    joined by key in the same exchange.
    """
    compared = [c for c in older.columns if c != key]

    def by_key(load: DataFrame, side: str) -> DataFrame:
        row = F.struct(*[quoted(c) for c in compared])
        return load.groupBy(quoted(key).alias(f"{side}_key")).agg(F.max(row).alias(side))

    both = by_key(older, "old").join(by_key(newer, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full_outer")
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in compared]
    none = F.array().cast("array<string>")
    changed = F.when(F.col("old").isNull() | F.col("new").isNull(), none).otherwise(F.array_compact(F.array(*differs)))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("changed") > 0, "changed")
    found = both.withColumn("changed", changed).withColumn("ChangeType", kind).filter(F.col("ChangeType").isNotNull())
    return found.select(F.coalesce("new_key", "old_key").alias(key), "ChangeType", F.col("changed").alias("ChangedColumns"))


def store_load(load: DataFrame, table_path: str, key: str) -> DataFrame | None:
    """Store a full load as the table's next version; returns how it differs from the version before, if there is one."""
    spark = load.sparkSession
    before = latest_version_path(spark, table_path)
    newer = replace_table(load, table_path)
    return compare_loads(spark.read.parquet(before), newer, key) if before else None
