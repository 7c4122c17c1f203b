SELECT Material, Plant, StorageLocation, Batch, InventoryStockType, MatlWrhsStkQtyInMatlBaseUnit,
    CAST(MatlWrhsStkQtyInMatlBaseUnit AS DECIMAL(18,0)) AS QuantityWhole,
    CAST(MatlWrhsStkQtyInMatlBaseUnit AS DECIMAL(18,3)) AS Quantity3
FROM stock_lines
