"""Rows that refer to missing records, counted per reference and set aside."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.text import is_blank
from stockwise.session import run_concurrently, table_root
from stockwise.sinks.tables import replace_table
from stockwise.sources.landed import read_landed


@dataclass(frozen=True)
class Reference:
    """Columns of a child extract that name a row of its parent, in the order of the parent's key."""

    child: str
    parent: str
    columns: tuple[str, ...]
    key: tuple[str, ...]


PURCHASE_ITEM = ("PurchaseOrder", "PurchaseOrderItem")
REFERENCES = (
    Reference("sales_order_items", "sales_orders", ("SalesOrder",), ("SalesOrder",)),
    Reference("sales_schedule_lines", "sales_order_items", ("SalesOrder", "SalesOrderItem"), ("SalesOrder", "SalesOrderItem")),
    Reference("purchase_schedule_lines", "purchase_order_items", ("PurchasingDocument", "PurchasingDocumentItem"), PURCHASE_ITEM),
    Reference("inbound_delivery_items", "purchase_order_items", ("ReferenceSDDocument", "ReferenceSDDocumentItem"), PURCHASE_ITEM),
    Reference("billing_items", "billing_headers", ("BillingDocument",), ("BillingDocument",)),
    Reference("billing_items", "sales_orders", ("ReferenceSDDocument",), ("SalesOrder",)),
    *(Reference(child, "products", ("Material",), ("Product",))
      for child in ("stock_lines", "sales_order_items", "purchase_order_items", "inbound_delivery_items")),
)
REPORT = "child_table string, parent_table string, row_count bigint, blank_rows bigint, orphan_rows bigint"


def orphan_row_quarantine(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the orphan rows of each reference to ``QUA_<child>_<parent>``; one report row per reference.

    A row is blank if any part of its reference is, and an orphan if no parent row equals it
    in all parts. All counts are taken while the orphans are written, so every child is read once.
    """
    root = (target_dir or table_root(spark)).rstrip("/")

    def set_aside(ref: Reference) -> tuple[str, str, int, int, int]:
        read, found = Observation(), Observation()
        blank = reduce(lambda a, b: a | b, [is_blank(c) for c in ref.columns])
        rows = read_landed(spark, source_dir, ref.child).observe(
            read, F.count(F.lit(1)).alias("rows"), F.count_if(blank).alias("blank"))
        known = read_landed(spark, source_dir, ref.parent).select(*[F.col(k).alias(f"_{k}") for k in ref.key])
        same = [F.col(c) == F.col(f"_{k}") for c, k in zip(ref.columns, ref.key, strict=True)]
        orphans = rows.filter(~blank).join(known, same, "left_anti").observe(found, F.count(F.lit(1)).alias("rows"))
        replace_table(orphans, f"{root}/QUA_{ref.child}_{ref.parent}")
        return ref.child, ref.parent, read.get["rows"], read.get["blank"], found.get["rows"]

    return spark.createDataFrame(run_concurrently([partial(set_aside, ref) for ref in REFERENCES]), REPORT)
