"""Source jobs over a folder of landed extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockwise.operators.aggregations import first_per_key
from stockwise.operators.ordering import with_key
from stockwise.schemas import BILLING_ITEM_COLUMNS
from stockwise.sources.landed import read_landed, without_metadata

SALES_ITEM_KEY = ("SalesOrder", "SalesOrderItem")
BILLING_ITEM_KEY = ("BillingDocument", "BillingDocumentItem")


def keyset_paged_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales order item, in (order, item) key order.

    Spark deals the rows into ranges of the full key and sorts each range by itself, so
    the whole extract is read without a page size. For single pages, resumed after the
    last key seen, see :func:`stockwise.operators.ordering.top_n_after_cursor`.
    """
    return without_metadata(read_landed(spark, source_dir, "sales_order_items")).orderBy(*SALES_ITEM_KEY)


def composite_keyset_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first fetched copy of every billing item, in (document, item) key order."""
    columns = [*BILLING_ITEM_COLUMNS, "page_no", "page_row"]
    items = read_landed(spark, source_dir, "billing_items")
    first = first_per_key(items, BILLING_ITEM_KEY, ["page_no", "page_row"], columns=columns)
    return first.select(*columns).orderBy(*BILLING_ITEM_KEY)


def projected_entity_scan(spark: SparkSession, source_dir: str, columns: Sequence[str] = ("Product",),
                          key: str = "Product") -> DataFrame:
    """Only the chosen product columns, the key appended when it was left out; unknown names fail."""
    return read_landed(spark, source_dir, "products").select(*with_key(columns, key))
