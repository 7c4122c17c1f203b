"""Availability mart: stock, demand, supply and available-to-promise per location and unit.

Stock drives the mart: every inventory row appears once per matching product
row, demand and supply attach by (Material, Plant, StorageLocation), and a
summary key without stock does not appear (see :func:`demand_without_stock`).

All three location summaries are grouped on the same key list, so Spark
co-partitions them and the three left joins run over one exchange of the
inventory side; adaptive execution broadcasts any summary that turns out small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.quantities import wide, zero_if_null
from stockwise.operators.aggregations import key_counts

LOCATION_KEY = ["Material", "Plant", "StorageLocation"]
GROUP_KEY = LOCATION_KEY + ["MaterialBaseUnit"]

MART_COLUMNS = (
    "Material", "Plant", "StorageLocation", "MaterialBaseUnit",
    "TotalOnHand", "UnrestrictedStock", "BlockedStock", "InTransferStock",
    "StockInQualityInspection", "IBShippingNotification",
    "RequestedQuantity", "SalesOrderQty", "ConfirmedSalesOrderQty", "DeliveredSalesOrderQty",
    "OpenConfirmedSalesOrderQty", "SalesOrderItemCount",
    "FutureRequestedQty",
    "PurchaseOrderOrderedQty", "PurchaseOrderCommittedQty", "PurchaseOrderQty", "FuturePurchaseOrderQty",
    "CumATP", "ATPWithPO", "EstimatedATP",
    "ProductDescription", "MaterialGroupCode", "ProductType", "ProductHierarchy", "ProductHierarchyLevel2Name",
)


def availability_mart(inventory: DataFrame, sales: DataFrame, future: DataFrame, purchase: DataFrame,
                      products: DataFrame) -> DataFrame:
    """The 29-column mart from the inventory, demand, future demand, supply and product models."""
    joined = (
        inventory
        .join(sales, LOCATION_KEY, "left")
        .join(future, LOCATION_KEY, "left")
        .join(purchase, LOCATION_KEY, "left")
        .join(products, "Material", "left")
    )
    free = zero_if_null(F.col("ValuateFreeStock"))
    open_confirmed = zero_if_null(F.col("OpenConfdDelivQtyInOrdQtyUnit"))
    purchase_qty = zero_if_null(F.col("PurchaseOrderQtyATP"))
    cum_atp = free - open_confirmed
    return joined.select(
        *GROUP_KEY,
        "TotalOnHand",
        F.col("ValuateFreeStock").alias("UnrestrictedStock"),
        "BlockedStock",
        F.col("InventoryStockType_04").alias("InTransferStock"),
        "StockInQualityInspection",
        F.col("Inbound_ShippingQty").alias("IBShippingNotification"),
        "RequestedQuantity",
        F.col("ScheduleLineOrderQuantity").alias("SalesOrderQty"),
        F.col("ConfdOrderQtyByMatlAvailCheck").alias("ConfirmedSalesOrderQty"),
        F.col("DeliveredQtyInOrderQtyUnit").alias("DeliveredSalesOrderQty"),
        F.col("OpenConfdDelivQtyInOrdQtyUnit").alias("OpenConfirmedSalesOrderQty"),
        "SalesOrderItemCount",
        wide(zero_if_null(F.col("FutureRequestedQty")), 3).alias("FutureRequestedQty"),
        wide(zero_if_null(F.col("PurchaseOrderQtyOrdered")), 3).alias("PurchaseOrderOrderedQty"),
        wide(zero_if_null(F.col("PurchaseOrderQtyCommitted")), 3).alias("PurchaseOrderCommittedQty"),
        wide(purchase_qty, 3).alias("PurchaseOrderQty"),
        wide(zero_if_null(F.col("FuturePurchaseOrderQty")), 3).alias("FuturePurchaseOrderQty"),
        wide(cum_atp, 3).alias("CumATP"),
        wide(cum_atp + purchase_qty, 3).alias("ATPWithPO"),
        wide(cum_atp + purchase_qty, 3).alias("EstimatedATP"),
        "ProductDescription", "MaterialGroupCode", "ProductType", "ProductHierarchy",
        "ProductHierarchyLevel2Name",
    )


def material_availability(mart: DataFrame, materials: Iterable[str]) -> DataFrame:
    """Mart rows of the listed materials (exact codes; repeats and unknown codes change nothing)."""
    wanted = sorted(set(materials))
    if not wanted:
        return mart.limit(0)
    return mart.filter(F.col("Material").isin(wanted))


def negative_atp_locations(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Stock rows with sales demand whose free stock minus open confirmed quantity is negative."""
    joined = inventory.join(sales, LOCATION_KEY, "inner")
    cum_atp = zero_if_null(F.col("ValuateFreeStock")) - zero_if_null(F.col("OpenConfdDelivQtyInOrdQtyUnit"))
    return joined.select(
        *GROUP_KEY, "ValuateFreeStock", "TotalOnHand", "OpenConfdDelivQtyInOrdQtyUnit",
        "SalesOrderItemCount", wide(cum_atp, 3).alias("CumATP"),
    ).filter(F.col("CumATP") < 0)


def location_star_join(inventory: DataFrame, sales: DataFrame, future: DataFrame,
                       purchase: DataFrame) -> DataFrame:
    """Stock rows with sales, future demand and supply summaries; unmatched measures stay NULL."""
    joined = (
        inventory.select(*GROUP_KEY, "TotalOnHand")
        .join(sales.select(*LOCATION_KEY, "RequestedQuantity", "SalesOrderItemCount"), LOCATION_KEY, "left")
        .join(future.select(*LOCATION_KEY, "FutureRequestedQty"), LOCATION_KEY, "left")
        .join(purchase.select(*LOCATION_KEY, "PurchaseOrderQtyATP"), LOCATION_KEY, "left")
    )
    return joined.select(*GROUP_KEY, "TotalOnHand", "RequestedQuantity", "SalesOrderItemCount",
                         "FutureRequestedQty", "PurchaseOrderQtyATP")


def demand_without_stock(inventory: DataFrame, sales: DataFrame, purchase: DataFrame) -> DataFrame:
    """Demand and supply location keys that have no stock row, so the mart drops them."""
    stock_keys = inventory.select(*LOCATION_KEY).distinct()
    demand = sales.select(*LOCATION_KEY, "RequestedQuantity", "OpenConfdDelivQtyInOrdQtyUnit")
    supply = purchase.select(*LOCATION_KEY, "PurchaseOrderQtyATP")
    cond = [demand[k].eqNullSafe(supply[k]) for k in LOCATION_KEY]
    both = demand.join(supply, cond, "full_outer").select(
        *[F.coalesce(demand[k], supply[k]).alias(k) for k in LOCATION_KEY],
        "RequestedQuantity", "OpenConfdDelivQtyInOrdQtyUnit", "PurchaseOrderQtyATP",
    )
    return both.join(stock_keys, LOCATION_KEY, "left_anti")


def _check_row(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    counts = key_counts(df, keys)
    return counts.select(
        F.lit(name).alias("model_name"),
        F.col("row_count"),
        F.col("distinct_keys"),
        ((F.col("null_keys") == 0) & (F.col("distinct_keys") == F.col("row_count"))).alias("is_unique"),
    )


def mart_join_key_check(inventory: DataFrame, sales: DataFrame, future: DataFrame, purchase: DataFrame,
                        products: DataFrame, mart: DataFrame) -> DataFrame:
    """One row per summary joined into the mart: rows, distinct keys, and whether they are unique."""
    parts = [
        _check_row("sales_demand", sales, LOCATION_KEY),
        _check_row("future_demand", future, LOCATION_KEY),
        _check_row("open_purchase_supply", purchase, LOCATION_KEY),
        _check_row("product_dimension", products, ["Material"]),
    ]
    tagged = mart.select(F.lit(1).alias("m"), F.lit(0).alias("i")).unionByName(
        inventory.select(F.lit(0).alias("m"), F.lit(1).alias("i")))
    totals = tagged.agg(F.count_if(F.col("m") == 1).alias("row_count"),
                        F.count_if(F.col("i") == 1).alias("distinct_keys"))
    parts.append(totals.select(
        F.lit("availability_mart").alias("model_name"), "row_count", "distinct_keys",
        (F.col("row_count") == F.col("distinct_keys")).alias("is_unique"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
