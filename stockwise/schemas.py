"""Declared schemas of the landed ERP extracts.

Extracts land as the API sends them: keys, codes and quantities as text, dates as
``/Date(ms)/`` text, a ``__metadata`` protocol object on every record. Declaring the
schema keeps reads independent of inference and makes a changed extract fail loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()

METADATA = T.StructType([T.StructField("id", S), T.StructField("uri", S), T.StructField("type", S)])
DEFERRED_LINK = T.StructType([T.StructField("__deferred", T.StructType([T.StructField("uri", S)]))])


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


STOCK_COLUMNS = (
    "Material", "Plant", "StorageLocation", "Batch", "Supplier", "Customer",
    "WBSElementInternalID", "SDDocument", "SDDocumentItem", "InventorySpecialStockType",
    "InventoryStockType", "MaterialBaseUnit", "MatlWrhsStkQtyInMatlBaseUnit",
)
# Source key of a stock record: Material through InventoryStockType.
STOCK_KEY = STOCK_COLUMNS[:11]

SALES_ORDER_COLUMNS = (
    "SalesOrder", "SalesOrderType", "SalesOrganization", "DistributionChannel",
    "OrganizationDivision", "SoldToParty", "CreationDate", "LastChangeDateTime",
    "RequestedDeliveryDate", "OverallSDProcessStatus", "OverallTotalDeliveryStatus",
    "TotalNetAmount", "TransactionCurrency",
)

SALES_ITEM_COLUMNS = (
    "SalesOrder", "SalesOrderItem", "SalesOrderItemCategory", "SalesOrderItemText",
    "Material", "ProductionPlant", "StorageLocation", "RequestedQuantity",
    "RequestedQuantityUnit", "SalesDocumentRjcnReason", "NetAmount",
)

SALES_LINE_COLUMNS = (
    "SalesOrder", "SalesOrderItem", "ScheduleLine", "RequestedDeliveryDate",
    "ConfirmedDeliveryDate", "OrderQuantityUnit", "ScheduleLineOrderQuantity",
    "ConfdOrderQtyByMatlAvailCheck", "DeliveredQtyInOrderQtyUnit",
    "OpenConfdDelivQtyInOrdQtyUnit",
)

PURCHASE_LINE_COLUMNS = (
    "PurchasingDocument", "PurchasingDocumentItem", "ScheduleLine",
    "ScheduleLineDeliveryDate", "ScheduleLineOrderQuantity",
    "ScheduleLineCommittedQuantity", "RoughGoodsReceiptQty",
)

BILLING_ITEM_COLUMNS = (
    "BillingDocument", "BillingDocumentItem", "SalesOrganization", "Material",
    "BillingQuantity", "BillingQuantityUnit", "NetAmount", "TransactionCurrency",
    "ReferenceSDDocument", "BillingDocumentDate", "CreationDate", "CreationTime",
)

DELIVERY_ITEM_COLUMNS = (
    "DeliveryDocument", "DeliveryDocumentItem", "Material", "Plant", "StorageLocation",
    "ActualDeliveryQuantity", "DeliveryQuantityUnit", "ProductAvailabilityDate",
    "GoodsMovementStatus", "ReferenceSDDocument", "ReferenceSDDocumentItem",
)

# The 19 product columns, in entity order.
PRODUCT_COLUMNS = (
    "Product", "ProductType", "CreationDate", "ProductHierarchy", "CreatedByUser",
    "LastChangeDate", "LastChangedByUser", "LastChangeDateTime", "IsMarkedForDeletion",
    "ProductOldID", "ProductGroup", "BaseUnit", "ItemCategoryGroup", "Division",
    "VolumeUnit", "MaterialVolume", "ANPCode", "ExternalProductGroup", "AuthorizationGroup",
)

SALES_DELIVERY_COLUMNS = (
    "Product", "ProductSalesOrg", "ProductDistributionChnl", "MinimumOrderQuantity",
    "AccountDetnProductGroup", "DeliveryNoteProcMinDelivQty", "ItemCategoryGroup",
    "ProductHierarchy", "FirstSalesSpecProductGroup", "SecondSalesSpecProductGroup",
    "CashDiscountIsDeductible",
)

HIERARCHY_COLUMNS = ("PH2Number", "PH2Name", "PH3Number", "PH3Name", "PH4Number", "PH4Name")


def _product_fields() -> list[T.StructField]:
    return [T.StructField(n, B if n == "IsMarkedForDeletion" else S) for n in PRODUCT_COLUMNS]


STOCK_LINES = T.StructType(_strings(*STOCK_COLUMNS) + [T.StructField("__metadata", METADATA)])

SALES_ORDERS = T.StructType(
    _strings(*SALES_ORDER_COLUMNS)
    + [T.StructField("__metadata", METADATA), T.StructField("to_Item", DEFERRED_LINK)]
)

SALES_ORDER_ITEMS = T.StructType(_strings(*SALES_ITEM_COLUMNS) + [T.StructField("__metadata", METADATA)])

SALES_SCHEDULE_LINES = T.StructType(_strings(*SALES_LINE_COLUMNS) + [T.StructField("__metadata", METADATA)])

PURCHASE_ORDER_ITEMS = T.StructType(
    _strings("PurchaseOrder", "PurchaseOrderItem", "PurchaseOrderItemText", "Material", "Plant",
             "StorageLocation", "OrderQuantity", "PurchaseOrderQuantityUnit")
    + [T.StructField("IsCompletelyDelivered", B), T.StructField("GoodsReceiptIsExpected", B)]
    + _strings("PurchasingDocumentDeletionCode", "NetPriceAmount", "DocumentCurrency")
    + [T.StructField("__metadata", METADATA)]
)

PURCHASE_SCHEDULE_LINES = T.StructType(_strings(*PURCHASE_LINE_COLUMNS) + [T.StructField("__metadata", METADATA)])

BILLING_ITEMS = T.StructType(
    _strings(*BILLING_ITEM_COLUMNS)
    + [T.StructField("__metadata", METADATA), T.StructField("page_no", T.LongType()),
       T.StructField("page_row", T.IntegerType())]
)

BILLING_HEADERS = T.StructType(
    _strings("BillingDocument", "BillingDocumentType", "SalesOrganization", "DistributionChannel", "SoldToParty",
             "PayerParty", "BillingDocumentDate", "CreationDate", "CreationTime", "TotalNetAmount",
             "TransactionCurrency")
    + [T.StructField("BillingDocumentIsCancelled", B), T.StructField("CancelledBillingDocument", S),
       T.StructField("__metadata", METADATA), T.StructField("to_Item", DEFERRED_LINK)]
)

INBOUND_DELIVERY_ITEMS = T.StructType(_strings(*DELIVERY_ITEM_COLUMNS) + [T.StructField("__metadata", METADATA)])

PRODUCTS = T.StructType(_product_fields() + [T.StructField("__metadata", METADATA)])

PRODUCT_CHANGES = T.StructType(
    _product_fields()
    + [T.StructField("__metadata", METADATA), T.StructField("page_no", T.LongType()),
       T.StructField("page_row", T.IntegerType()), T.StructField("landed_at", T.TimestampNTZType())]
)

PRODUCT_DESCRIPTIONS = T.StructType(
    _strings("Product", "Language", "ProductDescription") + [T.StructField("__metadata", METADATA)]
)

PRODUCT_SALES_DELIVERY = T.StructType(
    [T.StructField(n, B if n == "CashDiscountIsDeductible" else S) for n in SALES_DELIVERY_COLUMNS]
    + [T.StructField("__metadata", METADATA)]
)

PROFIT_CENTERS = T.StructType(
    _strings("ProfitCenter", "ControllingArea", "CompanyCode", "Segment") + [T.StructField("__metadata", METADATA)]
)

PROFIT_CENTER_TEXTS = T.StructType(
    _strings("ProfitCenter", "Language", "ProfitCenterName", "ProfitCenterLongName")
    + [T.StructField("__metadata", METADATA)]
)

HIERARCHY_MAP = T.StructType(_strings(*HIERARCHY_COLUMNS))

# Landed extract name -> declared schema.
LANDED = {
    "stock_lines": STOCK_LINES,
    "sales_orders": SALES_ORDERS,
    "sales_order_items": SALES_ORDER_ITEMS,
    "sales_schedule_lines": SALES_SCHEDULE_LINES,
    "purchase_order_items": PURCHASE_ORDER_ITEMS,
    "purchase_schedule_lines": PURCHASE_SCHEDULE_LINES,
    "billing_items": BILLING_ITEMS,
    "billing_headers": BILLING_HEADERS,
    "inbound_delivery_items": INBOUND_DELIVERY_ITEMS,
    "products": PRODUCTS,
    "product_changes": PRODUCT_CHANGES,
    "product_descriptions": PRODUCT_DESCRIPTIONS,
    "product_sales_delivery": PRODUCT_SALES_DELIVERY,
    "hierarchy_map": HIERARCHY_MAP,
    "profit_centers": PROFIT_CENTERS,
    "profit_center_texts": PROFIT_CENTER_TEXTS,
}
