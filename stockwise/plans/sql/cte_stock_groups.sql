-- Distinct stock records pivoted into stock-type buckets per location and unit.
-- A bucket is 0 with no matching record, NULL when every matching quantity is NULL.
stock_rows AS (
    SELECT DISTINCT Material, Plant, StorageLocation, Batch, Supplier, Customer, WBSElementInternalID,
           SDDocument, SDDocumentItem, InventorySpecialStockType, InventoryStockType, MaterialBaseUnit,
           CAST(MatlWrhsStkQtyInMatlBaseUnit AS DECIMAL(18,0)) AS qty
    FROM stock_lines
),
stock_groups AS (
    SELECT Material, Plant, StorageLocation, MaterialBaseUnit,
        CAST(CASE WHEN count(*) FILTER (WHERE InventoryStockType = '01') = 0 THEN 0
                  ELSE sum(qty) FILTER (WHERE InventoryStockType = '01') END AS DECIMAL(38,0)) AS ValuateFreeStock,
        CAST(CASE WHEN count(*) FILTER (WHERE InventoryStockType = '02') = 0 THEN 0
                  ELSE sum(qty) FILTER (WHERE InventoryStockType = '02') END AS DECIMAL(38,0)) AS StockInQualityInspection,
        CAST(CASE WHEN count(*) FILTER (WHERE InventoryStockType = '04') = 0 THEN 0
                  ELSE sum(qty) FILTER (WHERE InventoryStockType = '04') END AS DECIMAL(38,0)) AS InventoryStockType_04,
        CAST(CASE WHEN count(*) FILTER (WHERE InventoryStockType = '05') = 0 THEN 0
                  ELSE sum(qty) FILTER (WHERE InventoryStockType = '05') END AS DECIMAL(38,0)) AS InventoryStockType_05,
        CAST(CASE WHEN count(*) FILTER (WHERE InventoryStockType = '06') = 0 THEN 0
                  ELSE sum(qty) FILTER (WHERE InventoryStockType = '06') END AS DECIMAL(38,0)) AS InventoryStockType_06,
        CAST(CASE WHEN count(*) FILTER (WHERE InventoryStockType = '07') = 0 THEN 0
                  ELSE sum(qty) FILTER (WHERE InventoryStockType = '07') END AS DECIMAL(38,0)) AS BlockedStock,
        CAST(CASE WHEN count(*) FILTER (WHERE InventoryStockType = '10') = 0 THEN 0
                  ELSE sum(qty) FILTER (WHERE InventoryStockType = '10') END AS DECIMAL(38,0)) AS Inbound_ShippingQty,
        CAST(CASE WHEN count(*) FILTER (WHERE InventoryStockType IS NULL) = 0 THEN 0
                  ELSE sum(qty) FILTER (WHERE InventoryStockType IS NULL) END AS DECIMAL(38,0)) AS InventoryStockType_blank
    FROM stock_rows
    GROUP BY Material, Plant, StorageLocation, MaterialBaseUnit
)
