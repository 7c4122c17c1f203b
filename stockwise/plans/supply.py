"""Purchase supply: ordered, committed, effective and future quantities of open items.

A schedule line's effective quantity is the committed one unless that is 0 or
NULL, then the ordered one. Lines are summed per purchase item before the join
with items, so the join moves one row per item instead of one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.dates import epoch_to_date
from stockwise.functions.quantities import committed_else_ordered, to_quantity, wide, zero_if_null
from stockwise.operators.filters import is_false, on_or_after
from stockwise.operators.joins import renamed_key_join
from stockwise.schemas import DELIVERY_ITEM_COLUMNS

LINE_KEY = ["PurchasingDocument", "PurchasingDocumentItem"]
ITEM_KEY = ["PurchaseOrder", "PurchaseOrderItem"]
SUPPLY_KEY = ["Material", "Plant", "StorageLocation"]
# Goods movement status of a delivery whose goods are all in stock.
FULLY_POSTED = "C"


def _line_quantities(lines: DataFrame, as_of: dt.date | None) -> DataFrame:
    ordered = to_quantity(F.col("ScheduleLineOrderQuantity"), 3)
    committed = to_quantity(F.col("ScheduleLineCommittedQuantity"), 3)
    cols = [*LINE_KEY, ordered.alias("ordered"), committed.alias("committed"),
            committed_else_ordered(committed, ordered).alias("effective")]
    if as_of is not None:
        due = on_or_after(epoch_to_date(F.col("ScheduleLineDeliveryDate")), as_of)
        cols.append(due.alias("due"))
    return lines.select(*cols)


def dated_fallback_sum(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Per purchase item: effective quantity in total and for lines due from ``as_of`` on."""
    q = _line_quantities(lines, as_of)
    return q.groupBy(*LINE_KEY).agg(
        wide(F.sum("effective"), 3).alias("EffectiveQty"),
        wide(F.sum(F.when(F.col("due"), F.col("effective")).otherwise(F.lit(0))), 3).alias("FutureEffectiveQty"),
    )


def null_safe_totals(lines: DataFrame) -> DataFrame:
    """Per purchase item: plain and zero-filled committed sums, ordered sum and line count."""
    q = _line_quantities(lines, None)
    return q.groupBy(*LINE_KEY).agg(
        wide(F.sum("committed"), 3).alias("CommittedSum"),
        wide(F.sum(F.coalesce(F.col("committed"), F.lit(0))), 3).alias("CommittedSumZero"),
        wide(F.sum("ordered"), 3).alias("OrderedSum"),
        F.count(F.lit(1)).alias("LineCount"),
    )


def purchase_schedule_inner_join(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Each purchase item paired with each of its schedule lines."""
    left = items.select(*ITEM_KEY, "Material", "Plant", "StorageLocation", "IsCompletelyDelivered")
    right = lines.select(
        *LINE_KEY, "ScheduleLine",
        epoch_to_date(F.col("ScheduleLineDeliveryDate")).alias("ScheduleLineDeliveryDate"),
        to_quantity(F.col("ScheduleLineOrderQuantity"), 3).alias("ScheduleLineOrderQuantity"),
        to_quantity(F.col("ScheduleLineCommittedQuantity"), 3).alias("ScheduleLineCommittedQuantity"),
    )
    joined = renamed_key_join(left, right, list(zip(ITEM_KEY, LINE_KEY)), "inner")
    return joined.select(
        *ITEM_KEY, "ScheduleLine", "Material", "Plant", "StorageLocation", "IsCompletelyDelivered",
        "ScheduleLineDeliveryDate", "ScheduleLineOrderQuantity", "ScheduleLineCommittedQuantity",
    )


def open_purchase_supply(items: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Supply of purchase items not yet completely delivered, per location."""
    q = _line_quantities(lines, as_of)
    per_item = q.groupBy(*LINE_KEY).agg(
        F.sum("ordered").alias("ordered"),
        F.sum("committed").alias("committed"),
        F.sum("effective").alias("effective"),
        F.sum(F.when(F.col("due"), F.col("effective")).otherwise(F.lit(0))).alias("future"),
    )
    open_items = items.filter(is_false(F.col("IsCompletelyDelivered"))).select(*ITEM_KEY, *SUPPLY_KEY)
    joined = renamed_key_join(open_items, per_item, list(zip(ITEM_KEY, LINE_KEY)), "inner")
    return joined.groupBy(*SUPPLY_KEY).agg(
        wide(F.sum("ordered"), 3).alias("PurchaseOrderQtyOrdered"),
        wide(F.sum("committed"), 3).alias("PurchaseOrderQtyCommitted"),
        wide(F.sum("future"), 3).alias("FuturePurchaseOrderQty"),
        wide(F.sum("effective"), 3).alias("PurchaseOrderQtyATP"),
    )


def open_supply_lines(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Every schedule line of items not yet completely delivered: where, in which unit, when and how much."""
    open_items = items.filter(is_false(F.col("IsCompletelyDelivered"))).select(
        *ITEM_KEY, *SUPPLY_KEY, F.col("PurchaseOrderQuantityUnit").alias("Unit"))
    ordered = to_quantity(F.col("ScheduleLineOrderQuantity"), 3)
    committed = to_quantity(F.col("ScheduleLineCommittedQuantity"), 3)
    dated = lines.select(*LINE_KEY, epoch_to_date(F.col("ScheduleLineDeliveryDate")).alias("DeliveryDay"),
                         committed_else_ordered(committed, ordered).alias("EffectiveQty"))
    joined = renamed_key_join(open_items, dated, list(zip(ITEM_KEY, LINE_KEY)), "inner")
    return joined.select(*SUPPLY_KEY, "Unit", "DeliveryDay", "EffectiveQty")


def purchase_delivery_tracking(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Announced, arrived and expected quantity of each purchase item not yet completely delivered.

    A delivery has arrived once its goods movement is fully posted. Deliveries are summed
    per purchase item before they meet the items, so an item appears once, announced or not.
    """
    quantity = to_quantity(F.col("ActualDeliveryQuantity"), 3)
    arrived = F.coalesce(F.col("GoodsMovementStatus") == FULLY_POSTED, F.lit(False))
    announced = deliveries.select(*DELIVERY_ITEM_COLUMNS).distinct().groupBy(
        F.col("ReferenceSDDocument").alias("PurchaseOrder"), F.col("ReferenceSDDocumentItem").alias("PurchaseOrderItem"),
    ).agg(
        F.sum(quantity).alias("announced"),
        F.sum(F.when(arrived, quantity)).alias("arrived"),
        F.sum(F.when(~arrived, quantity)).alias("expected"),
        F.min(F.when(~arrived, epoch_to_date(F.col("ProductAvailabilityDate")))).alias("NextAvailabilityDate"),
    )
    open_items = items.filter(is_false(F.col("IsCompletelyDelivered"))).select(
        *ITEM_KEY, *SUPPLY_KEY, zero_if_null(to_quantity(F.col("OrderQuantity"), 3)).alias("ordered"))
    return open_items.join(announced, ITEM_KEY, "left").select(
        *ITEM_KEY, *SUPPLY_KEY,
        wide("ordered", 3).alias("OrderQuantity"),
        wide(zero_if_null("announced"), 3).alias("AnnouncedQty"),
        wide(zero_if_null("arrived"), 3).alias("ArrivedQty"),
        wide(zero_if_null("expected"), 3).alias("ExpectedQty"),
        wide(F.col("ordered") - zero_if_null("announced"), 3).alias("OutstandingQty"),
        "NextAvailabilityDate",
    )


def as_of_filter(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Schedule lines due on or after ``as_of``; NULL dates fail."""
    day = epoch_to_date(F.col("ScheduleLineDeliveryDate"))
    return lines.select(
        "PurchasingDocument", "PurchasingDocumentItem", "ScheduleLine", day.alias("DeliveryDay"),
        "ScheduleLineOrderQuantity", "ScheduleLineCommittedQuantity",
    ).filter(on_or_after(F.col("DeliveryDay"), as_of))
