"""Sales demand: requested, scheduled, confirmed, delivered and open quantities.

Schedule lines are summed per order item *before* they meet the items, so an item
with several lines never multiplies its requested quantity. Future demand reads
headers only through a semi join, so a header landed twice counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.dates import epoch_to_date
from stockwise.functions.quantities import to_quantity, wide
from stockwise.functions.text import is_blank
from stockwise.operators.aggregations import sum_or_zero
from stockwise.operators.filters import on_or_after, org_range_filter

ITEM_KEY = ["SalesOrder", "SalesOrderItem"]
LINE_QUANTITIES = (
    "ScheduleLineOrderQuantity",
    "ConfdOrderQtyByMatlAvailCheck",
    "DeliveredQtyInOrderQtyUnit",
    "OpenConfdDelivQtyInOrdQtyUnit",
)
# Header delivery statuses of orders that are still open or partly delivered.
OPEN_DELIVERY_STATUSES = ("A", "B")


def _demand_key() -> list:
    """Demand location key: the item's production plant is reported as Plant."""
    return [F.col("Material"), F.col("ProductionPlant").alias("Plant"), F.col("StorageLocation")]


def schedule_line_rollup(lines: DataFrame, with_count: bool = False) -> DataFrame:
    """Four quantity sums per (SalesOrder, SalesOrderItem), NULL when all values are NULL."""
    aggs = [wide(F.sum(to_quantity(F.col(c), 3)), 3).alias(c) for c in LINE_QUANTITIES]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("ScheduleLines"))
    return lines.groupBy(*ITEM_KEY).agg(*aggs)


def not_rejected(items: DataFrame) -> DataFrame:
    """Items whose rejection reason is blank."""
    return items.filter(is_blank(F.col("SalesDocumentRjcnReason")))


def item_schedule_left_join(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Every item with the totals of its schedule lines; unscheduled items keep NULL totals."""
    rolled = schedule_line_rollup(lines, with_count=True)
    joined = items.select(
        *ITEM_KEY, "Material", "ProductionPlant", "StorageLocation",
        to_quantity(F.col("RequestedQuantity"), 3).alias("RequestedQuantity"),
    ).join(rolled, ITEM_KEY, "left")
    return joined.select(
        *ITEM_KEY, "Material", "ProductionPlant", "StorageLocation", "RequestedQuantity",
        *LINE_QUANTITIES,
        F.coalesce(F.col("ScheduleLines"), F.lit(0)).cast("bigint").alias("ScheduleLines"),
    )


def sales_demand(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Demand of non-rejected items per (Material, Plant, StorageLocation)."""
    kept = not_rejected(items).select(
        *ITEM_KEY, "Material", "ProductionPlant", "StorageLocation",
        to_quantity(F.col("RequestedQuantity"), 3).alias("RequestedQuantity"),
    )
    joined = kept.join(schedule_line_rollup(lines), ITEM_KEY, "left")
    return joined.groupBy(*_demand_key()).agg(
        wide(F.sum("RequestedQuantity"), 3).alias("RequestedQuantity"),
        *[wide(sum_or_zero(F.col(c)), 3).alias(c) for c in LINE_QUANTITIES],
        F.count(F.lit(1)).alias("SalesOrderItemCount"),
    )


def open_demand_lines(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Every schedule line of non-rejected items: where, in which unit, when and how much is still open."""
    kept = not_rejected(items).select(*ITEM_KEY, *_demand_key())
    dated = lines.select(
        *ITEM_KEY, "ScheduleLine", F.col("OrderQuantityUnit").alias("Unit"),
        epoch_to_date(F.col("RequestedDeliveryDate")).alias("RequestedDeliveryDate"),
        epoch_to_date(F.col("ConfirmedDeliveryDate")).alias("ConfirmedDeliveryDate"),
        wide(to_quantity(F.col("OpenConfdDelivQtyInOrdQtyUnit"), 3), 3).alias("OpenQty"),
    )
    return kept.join(dated, ITEM_KEY, "inner")


def scoped_headers(headers: DataFrame) -> DataFrame:
    """Headers of the extracted sales organisations (half-open text range)."""
    return org_range_filter(headers)


def item_header_join(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Items of scoped headers, with the header's organisation, status and delivery day."""
    head = scoped_headers(headers).select(
        "SalesOrder", "SalesOrganization", "OverallTotalDeliveryStatus", "RequestedDeliveryDate",
    ).distinct()
    joined = items.select(
        *ITEM_KEY, "Material", "ProductionPlant", "StorageLocation", "RequestedQuantity",
        "SalesDocumentRjcnReason",
    ).join(head, "SalesOrder", "inner")
    return joined.select(
        *ITEM_KEY, "Material", "ProductionPlant", "StorageLocation", "RequestedQuantity",
        "SalesDocumentRjcnReason", "SalesOrganization", "OverallTotalDeliveryStatus",
        epoch_to_date(F.col("RequestedDeliveryDate")).alias("RequestedDeliveryDate"),
    )


def open_headers_due(headers: DataFrame, as_of: dt.date) -> DataFrame:
    """Order numbers of scoped, open or partly delivered headers due on or after ``as_of``."""
    return (
        scoped_headers(headers)
        .filter(F.col("OverallTotalDeliveryStatus").isin(*OPEN_DELIVERY_STATUSES))
        .filter(on_or_after(epoch_to_date(F.col("RequestedDeliveryDate")), as_of))
        .select("SalesOrder")
    )


def future_demand(items: DataFrame, headers: DataFrame, as_of: dt.date) -> DataFrame:
    """Requested quantity of non-rejected items on open orders due from ``as_of`` on."""
    due = not_rejected(items).join(open_headers_due(headers, as_of), "SalesOrder", "left_semi")
    return due.groupBy(*_demand_key()).agg(
        wide(F.sum(to_quantity(F.col("RequestedQuantity"), 3)), 3).alias("FutureRequestedQty"),
    )
