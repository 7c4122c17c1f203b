"""A hand-worked availability mart: every branch of the inventory, demand, supply and product rules.

All rows are made up for the test. Plant is PL01 throughout; the as-of date is 2024-06-15.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockwise import schemas
from stockwise.plans import availability, demand, inventory, products, supply

AS_OF = dt.date(2024, 6, 15)


def epoch(day: str | None) -> str | None:
    if day is None:
        return None
    ms = int((dt.datetime.fromisoformat(day) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    return f"/Date({ms})/"


def frame(spark, schema, rows: list[dict]):
    def value(field, row):
        if field.name in row:
            return row[field.name]
        return "" if field.dataType == schemas.S and field.name != "__metadata" else None
    return spark.createDataFrame([tuple(value(f, r) for f in schema.fields) for r in rows], schema)


STOCK = [
    # (material, location, unit, type, quantity, batch)
    ("MAT1", "WA10", "PC", "01", "2.500", "B1"),   # rounded before the sum: 3 + 3
    ("MAT1", "WA10", "PC", "01", "2.500", "B2"),
    ("MAT1", "WA10", "PC", "02", "1.000", ""),
    ("MAT1", "WA10", "PC", "07", "4.000", ""),
    ("MAT1", "WA10", "PC", "04", "9.000", ""),     # not part of on-hand
    ("MAT1", "", "PC", "10", "5.000", ""),         # the only named location is the target
    ("MAT1", None, "PC", "10", "2.000", ""),       # NULL is blank too
    ("MAT1", "", "PC", "01", "100.000", ""),       # blank non-inbound stock is discarded
    ("MAT2", "WA00", "PC", "01", "1.000", ""),
    ("MAT2", "WB00", "PC", "10", "1.000", ""),     # greatest 00 location is the target
    ("MAT2", "WC30", "PC", None, "8.000", ""),     # NULL type goes to the blank bucket
    ("MAT2", " ", "PC", "10", "3.000", ""),
    ("MAT3", "WA10", "PC", "03", "5.000", ""),     # unlisted type
    ("MAT3", "WB20", "PC", "", "5.000", ""),       # empty type
    ("MAT3", "", "PC", "10", "6.000", ""),         # no target: lost
    ("MAT4", "WA00", "PC", "01", "1.000", ""),     # two units at the target, each credited
    ("MAT4", "WA00", "SET", "01", "2.000", ""),
    ("MAT4", "", "PC", "10", "3.000", ""),
    ("MAT5", "", "PC", "10", "4.000", ""),         # no named location: no output row
]

SALES_ITEMS = [
    # (order, item, material, location, requested, rejection)
    ("SO1", "10", "MAT1", "WA10", "5.000", ""),
    ("SO1", "20", "MAT1", "WA10", "50.000", "Z1"),
    ("SO1", "30", "MAT9", "WA10", "7.000", ""),
    ("SO2", "10", "MAT1", "WA10", "4.000", None),
    ("SO3", "10", "MAT2", "WA00", "2.000", " "),
    ("SO4", "10", "MAT1", "WA10", "1.000", ""),
]
SALES_LINES = [
    # (order, item, line, ordered, confirmed, delivered, open)
    ("SO1", "10", "1", "3.000", "3.000", "1.000", "2.000"),
    ("SO1", "10", "2", "2.000", "2.000", "0.000", "2.000"),
    ("SO1", "20", "1", "50.000", "50.000", "0.000", "50.000"),
    ("SO2", "10", "1", "4.000", "4.000", "0.000", "4.000"),
]
HEADERS = [("SO1", "2024-06-15", "A"), ("SO2", "2024-06-14", "B"), ("SO3", "2024-07-01", "C")]
PURCHASE_ITEMS = [
    ("PO1", "10", "MAT1", "WA10", False),
    ("PO1", "20", "MAT1", "WA10", True),
    ("PO2", "10", "MAT2", "WB00", None),
    ("PO3", "10", "MAT2", "WA00", False),
]
PURCHASE_LINES = [
    # (order, item, line, date, ordered, committed)
    ("PO1", "10", "1", "2024-06-15", "10.000", "0.000"),
    ("PO1", "10", "2", "2024-06-14", "6.000", "4.000"),
    ("PO1", "10", "3", None, "1.000", None),
    ("PO1", "20", "1", "2024-07-01", "99.000", "99.000"),
    ("PO2", "10", "1", "2024-07-01", "5.000", "5.000"),
]

# Material, location, unit -> on hand, free, inbound, requested, open, items, future demand,
# purchase, future purchase, CumATP, ATPWithPO
EXPECTED = {
    ("MAT1", "WA10", "PC"): (11, 6, 7, 10, 8, 3, 5, 15, 10, -2, 13),
    ("MAT2", "WA00", "PC"): (1, 1, 0, 2, 0, 1, 0, 0, 0, 1, 1),
    ("MAT2", "WB00", "PC"): (0, 0, 4, None, None, None, 0, 0, 0, 0, 0),
    ("MAT2", "WC30", "PC"): (0, 0, 0, None, None, None, 0, 0, 0, 0, 0),
    ("MAT3", "WA10", "PC"): (0, 0, 0, None, None, None, 0, 0, 0, 0, 0),
    ("MAT3", "WB20", "PC"): (0, 0, 0, None, None, None, 0, 0, 0, 0, 0),
    ("MAT4", "WA00", "PC"): (1, 1, 3, None, None, None, 0, 0, 0, 1, 1),
    ("MAT4", "WA00", "SET"): (2, 2, 3, None, None, None, 0, 0, 0, 2, 2),
}
EXPECTED_PRODUCTS = {
    "MAT1": ("Widget", "ALPHA"),
    "MAT2": (None, None),
    "MAT3": ("Bolt", None),
    "MAT4": (None, None),
}


@pytest.fixture(scope="module")
def mart(spark):
    stock = frame(spark, schemas.STOCK_LINES, [
        {"Material": m, "Plant": "PL01", "StorageLocation": loc, "MaterialBaseUnit": u, "InventoryStockType": t,
         "MatlWrhsStkQtyInMatlBaseUnit": q, "Batch": b} for m, loc, u, t, q, b in STOCK])
    items = frame(spark, schemas.SALES_ORDER_ITEMS, [
        {"SalesOrder": o, "SalesOrderItem": i, "Material": m, "ProductionPlant": "PL01", "StorageLocation": loc,
         "RequestedQuantity": q, "SalesDocumentRjcnReason": r} for o, i, m, loc, q, r in SALES_ITEMS])
    lines = frame(spark, schemas.SALES_SCHEDULE_LINES, [
        {"SalesOrder": o, "SalesOrderItem": i, "ScheduleLine": n, "ScheduleLineOrderQuantity": a,
         "ConfdOrderQtyByMatlAvailCheck": b, "DeliveredQtyInOrderQtyUnit": c, "OpenConfdDelivQtyInOrdQtyUnit": d}
        for o, i, n, a, b, c, d in SALES_LINES])
    headers = frame(spark, schemas.SALES_ORDERS, [
        {"SalesOrder": o, "SalesOrganization": "7500", "RequestedDeliveryDate": epoch(d),
         "OverallTotalDeliveryStatus": s} for o, d, s in HEADERS])
    p_items = frame(spark, schemas.PURCHASE_ORDER_ITEMS, [
        {"PurchaseOrder": o, "PurchaseOrderItem": i, "Material": m, "Plant": "PL01", "StorageLocation": loc,
         "IsCompletelyDelivered": done, "GoodsReceiptIsExpected": True} for o, i, m, loc, done in PURCHASE_ITEMS])
    p_lines = frame(spark, schemas.PURCHASE_SCHEDULE_LINES, [
        {"PurchasingDocument": o, "PurchasingDocumentItem": i, "ScheduleLine": n,
         "ScheduleLineDeliveryDate": epoch(d), "ScheduleLineOrderQuantity": a, "ScheduleLineCommittedQuantity": c}
        for o, i, n, d, a, c in PURCHASE_LINES])
    prods = frame(spark, schemas.PRODUCTS, [
        {"Product": p, "ProductType": "FERT", "ProductGroup": "G1", "IsMarkedForDeletion": False}
        for p in ("MAT1", "MAT2", "MAT3")])
    descriptions = frame(spark, schemas.PRODUCT_DESCRIPTIONS, [
        {"Product": "MAT1", "Language": "EN", "ProductDescription": "Widget"},
        {"Product": "MAT1", "Language": "DE", "ProductDescription": "Ding"},
        {"Product": "MAT2", "Language": "DE", "ProductDescription": "Teil"},
        {"Product": "MAT3", "Language": "EN", "ProductDescription": "Bolt"},
    ])
    delivery = frame(spark, schemas.PRODUCT_SALES_DELIVERY, [
        {"Product": "MAT1", "ProductSalesOrg": "7510", "ProductDistributionChnl": "10",
         "ProductHierarchy": "900002001001"},
        {"Product": "MAT1", "ProductSalesOrg": "7500", "ProductDistributionChnl": "10",
         "ProductHierarchy": "900001001001"},
        {"Product": "MAT2", "ProductSalesOrg": "7500", "ProductDistributionChnl": "10",
         "ProductHierarchy": "900009001001"},
    ])
    hierarchy = frame(spark, schemas.HIERARCHY_MAP, [
        {"PH2Number": "900001", "PH2Name": "ALPHA", "PH3Number": "900001001", "PH4Number": "900001001001"},
        {"PH2Number": "900002", "PH2Name": "BETA", "PH3Number": "900002001", "PH4Number": "900002001001"},
    ])
    result = availability.availability_mart(
        inventory.inventory_balances(stock),
        demand.sales_demand(items, lines),
        demand.future_demand(items, headers, AS_OF),
        supply.open_purchase_supply(p_items, p_lines, AS_OF),
        products.product_dimension(prods, descriptions, delivery, hierarchy),
    )
    return {(r.Material, r.StorageLocation, r.MaterialBaseUnit): r for r in result.collect()}


def _num(v):
    return None if v is None else Decimal(v)


def test_mart_rows_are_the_named_stock_groups(mart):
    assert set(mart) == set(EXPECTED)


@pytest.mark.parametrize("key", sorted(EXPECTED))
def test_mart_measures(mart, key):
    r = mart[key]
    got = (r.TotalOnHand, r.UnrestrictedStock, r.IBShippingNotification, r.RequestedQuantity,
           r.OpenConfirmedSalesOrderQty, r.SalesOrderItemCount, r.FutureRequestedQty, r.PurchaseOrderQty,
           r.FuturePurchaseOrderQty, r.CumATP, r.ATPWithPO)
    want = EXPECTED[key]
    assert tuple(_num(g) if i != 5 else g for i, g in enumerate(got)) == tuple(
        _num(w) if i != 5 else w for i, w in enumerate(want))
    assert r.EstimatedATP == r.ATPWithPO


@pytest.mark.parametrize("key", sorted(EXPECTED))
def test_mart_product_attributes(mart, key):
    r = mart[key]
    assert (r.ProductDescription, r.ProductHierarchyLevel2Name) == EXPECTED_PRODUCTS[key[0]]


def test_mart_column_order(spark, mart):
    row = next(iter(mart.values()))
    assert tuple(row.asDict()) == availability.MART_COLUMNS
