"""Inventory balances: stock buckets per storage location and unit.

Stock records are deduplicated (a page landed twice), rounded to whole numbers
row by row, and pivoted into fixed stock-type buckets per location and unit.
Inbound stock that arrived without a storage location is credited to one target
location per material and plant: the only named one, else the greatest location
ending in ``00``.

Plan shape: the deduplication and the pivot are two aggregates with map-side
combine, so a material holding a large share of stock rows is reduced before any
shuffle. The per-plant target and unassigned total are window aggregates over the
already-pivoted groups (a handful of rows per material and plant), which costs one
small shuffle and no self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.quantities import to_quantity, wide, zero_if_null
from stockwise.functions.text import is_blank
from stockwise.operators.aggregations import bucket_sum
from stockwise.schemas import STOCK_KEY

# Stock type code -> bucket column. None stands for a stock type left empty (NULL).
STOCK_BUCKETS = (
    ("01", "ValuateFreeStock"),
    ("02", "StockInQualityInspection"),
    ("04", "InventoryStockType_04"),
    ("05", "InventoryStockType_05"),
    ("06", "InventoryStockType_06"),
    ("07", "BlockedStock"),
    ("10", "Inbound_ShippingQty"),
    (None, "InventoryStockType_blank"),
)
INBOUND = "Inbound_ShippingQty"
# Suffix of the storage locations that may receive unassigned inbound stock.
TARGET_SUFFIX = "00"

PLANT_KEY = ["Material", "Plant"]
LOCATION_KEY = ["Material", "Plant", "StorageLocation"]
GROUP_KEY = ["Material", "Plant", "StorageLocation", "MaterialBaseUnit"]
QUANTITY = "MatlWrhsStkQtyInMatlBaseUnit"


def distinct_stock(stock: DataFrame) -> DataFrame:
    """Stock records with exact copies removed (only the columns the models read)."""
    return stock.select(*STOCK_KEY, "MaterialBaseUnit", QUANTITY).distinct()


def stock_type_pivot(stock: DataFrame, scale: int = 0) -> DataFrame:
    """Fixed stock-type pivot per (Material, Plant, StorageLocation, MaterialBaseUnit).

    Each record's quantity is rounded to ``scale`` places before it is summed.
    Unknown stock types, ``''`` included, land in no bucket but keep their group.
    Blank locations are kept as stored (NULL, ``''`` and ``' '`` are three groups).
    """
    rows = distinct_stock(stock).select(
        *GROUP_KEY, "InventoryStockType", to_quantity(F.col(QUANTITY), scale=scale).alias("__qty"))
    qty = F.col("__qty")
    kind = F.col("InventoryStockType")
    buckets = []
    for code, name in STOCK_BUCKETS:
        match = kind.isNull() if code is None else F.coalesce(kind == F.lit(code), F.lit(False))
        buckets.append(wide(bucket_sum(match, qty), scale).alias(name))
    return rows.groupBy(*GROUP_KEY).agg(*buckets)


def _named() -> Column:
    return ~is_blank(F.col("StorageLocation"))


def _target_from(named_groups: Column, only_named: Column, greatest_suffixed: Column) -> Column:
    return F.when(named_groups == 1, only_named).otherwise(greatest_suffixed)


def _suffixed_location() -> Column:
    loc = F.col("StorageLocation")
    return F.when(loc.endswith(TARGET_SUFFIX), loc)


def unassigned_inbound_total(groups: DataFrame) -> DataFrame:
    """Per (Material, Plant) with a blank-location group: the inbound total of those groups."""
    blank = groups.filter(is_blank(F.col("StorageLocation")))
    return blank.groupBy(*PLANT_KEY).agg(wide(F.sum(INBOUND), 0).alias("UnassignedInbound"))


def target_location_pick(groups: DataFrame) -> DataFrame:
    """Per (Material, Plant): how many groups are named, and the target location.

    A location carrying two units counts twice, so it is the only named location
    only when it also has a single unit.
    """
    named = _named()
    agg = groups.groupBy(*PLANT_KEY).agg(
        F.count_if(named).alias("NamedGroups"),
        F.max(F.when(named, F.col("StorageLocation"))).alias("__only"),
        F.max(_suffixed_location()).alias("__suffixed"),
    )
    return agg.select(
        *PLANT_KEY,
        F.col("NamedGroups").cast("bigint").alias("NamedGroups"),
        _target_from(F.col("NamedGroups"), F.col("__only"), F.col("__suffixed")).alias("TargetStorageLocation"),
    )


def with_reallocation(groups: DataFrame) -> DataFrame:
    """Pivot groups with ``__unassigned`` and ``__target`` of their material and plant."""
    w = Window.partitionBy(*PLANT_KEY)
    named = _named()
    named_groups = F.count_if(named).over(w)
    only_named = F.max(F.when(named, F.col("StorageLocation"))).over(w)
    greatest = F.max(_suffixed_location()).over(w)
    unassigned = F.sum(F.when(~named, F.col(INBOUND))).over(w)
    return groups.select(
        "*",
        unassigned.alias("__unassigned"),
        _target_from(named_groups, only_named, greatest).alias("__target"),
    )


def _credit() -> Column:
    at_target = F.coalesce(F.col("StorageLocation") == F.col("__target"), F.lit(False))
    return F.coalesce(F.when(at_target, F.col("__unassigned")), F.lit(0))


def inbound_reallocation(groups: DataFrame) -> DataFrame:
    """Inbound before and after crediting unassigned inbound stock, per named group."""
    realloc = with_reallocation(groups).filter(_named())
    credit = wide(_credit(), 0)
    return realloc.select(
        *GROUP_KEY,
        F.col(INBOUND).alias("InboundBefore"),
        credit.alias("InboundCredit"),
        wide(F.col(INBOUND) + credit, 0).alias("InboundAfter"),
    )


def inventory_balances(stock: DataFrame, scale: int = 0) -> DataFrame:
    """Stock buckets and on-hand total per named location and unit, after reallocation."""
    realloc = with_reallocation(stock_type_pivot(stock, scale)).filter(_named())
    bucket_names = [name for _, name in STOCK_BUCKETS]
    cols = []
    for name in bucket_names:
        if name == INBOUND:
            cols.append(wide(F.col(INBOUND) + _credit(), scale).alias(INBOUND))
        else:
            cols.append(F.col(name))
    on_hand = (zero_if_null(F.col("ValuateFreeStock")) + zero_if_null(F.col("StockInQualityInspection"))
               + zero_if_null(F.col("BlockedStock")))
    return realloc.select(*GROUP_KEY, *cols, wide(on_hand, scale).alias("TotalOnHand"))


def quantity_casts(stock: DataFrame) -> DataFrame:
    """Stock quantity text as whole and three-place decimals, halves away from zero."""
    return stock.select(
        "Material", "Plant", "StorageLocation", "Batch", "InventoryStockType", QUANTITY,
        to_quantity(F.col(QUANTITY), scale=0).alias("QuantityWhole"),
        to_quantity(F.col(QUANTITY), scale=3).alias("Quantity3"),
    )
