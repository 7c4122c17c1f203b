"""Sink jobs: typed creation, replace, append, exports and keyed upsert of landed extracts.

Each job writes below the table root of the session unless a target is given:
tables as new versions of ``<root>/<table>``, exports into a fresh
``<root>/exports/<name>/run=<id>`` folder. It returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.dates import epoch_millis
from stockwise.schemas import PRODUCT_COLUMNS
from stockwise.session import table_root
from stockwise.sinks import exports
from stockwise.sinks.tables import append_rows, create_empty_version, create_typed_table as create_empty
from stockwise.sinks.tables import keyed_upsert as upsert
from stockwise.sinks.tables import replace_table, write_new_version
from stockwise.sources.landed import read_landed, without_metadata

# Rows per insert batch and per bulk-load file.
APPEND_CHUNK = 100_000
EXPORT_CHUNK = 300_000


def _target(spark: SparkSession, name: str, target_dir: str | None) -> str:
    return f"{(target_dir or table_root(spark)).rstrip('/')}/{name}"


def _sales_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return without_metadata(read_landed(spark, source_dir, "sales_order_items"))


def create_typed_table(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Replace the sales item staging table with an empty typed one; one row per column type."""
    return create_empty(_sales_items(spark, source_dir), _target(spark, "STG_SalesOrderItem_typed", target_dir))


def chunked_append(spark: SparkSession, source_dir: str, chunk_size: int = APPEND_CHUNK,
                   target_dir: str | None = None) -> DataFrame:
    """Start from an empty sales item table, append all rows in chunks, return the table read back."""
    items = _sales_items(spark, source_dir)
    version = create_empty_version(items, _target(spark, "STG_SalesOrderItem_appended", target_dir))
    return append_rows(items, version, chunk_size)


def replace_table_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Full refresh of the sales item staging table in one write, read back."""
    return replace_table(_sales_items(spark, source_dir), _target(spark, "STG_SalesOrderItem", target_dir))


def delimited_export(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Export sales items as pipe-separated files with a header and read them back."""
    items = _sales_items(spark, source_dir)
    path = exports.export_folder(_target(spark, "exports", target_dir), "sales_order_items_delimited")
    exports.delimited_export(items, path)
    return exports.read_delimited(spark, path, items.schema, header=True)


def _purchase_items_text(spark: SparkSession, source_dir: str) -> DataFrame:
    items = without_metadata(read_landed(spark, source_dir, "purchase_order_items"))
    return items.select(*[F.col(c).cast("string").alias(c) for c in items.columns])


def sanitized_bulk_export(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Export purchase items as headerless, scrubbed pipe-separated files and read them back."""
    items = _purchase_items_text(spark, source_dir)
    path = exports.export_folder(_target(spark, "exports", target_dir), "purchase_order_items_bulk")
    exports.sanitized_bulk_export(items, path)
    return exports.read_delimited(spark, path, exports.all_text_schema(items.columns), header=False,
                                  empty_as_null=False)


def chunked_parallel_export(spark: SparkSession, source_dir: str, chunk_size: int = EXPORT_CHUNK,
                            target_dir: str | None = None) -> DataFrame:
    """Export scrubbed stock rows as headerless files of at most ``chunk_size`` rows, written in parallel."""
    stock = without_metadata(read_landed(spark, source_dir, "stock_lines"))
    path = exports.export_folder(_target(spark, "exports", target_dir), "stock_lines_bulk")
    exports.sanitized_bulk_export(stock, path, chunk_size=chunk_size)
    return exports.exported_files(spark, path)


def _change_order() -> list:
    """Version order of product records: change instant, then landing time and position.

    Rows tied on all of these are ordered by their values (NULL lowest), so the pick is
    deterministic.
    """
    return [epoch_millis(F.col("LastChangeDateTime")), F.col("landed_at"), F.col("page_no"), F.col("page_row"),
            F.struct(*[F.col(c) for c in PRODUCT_COLUMNS])]


def keyed_upsert(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Apply all product changes to the product table by key, written as a new table version."""
    base = read_landed(spark, source_dir, "products")
    batch = read_landed(spark, source_dir, "product_changes")
    merged = upsert(base, batch, ["Product"], _change_order(), list(PRODUCT_COLUMNS))
    return write_new_version(merged, _target(spark, "STG_Product_versions", target_dir))
