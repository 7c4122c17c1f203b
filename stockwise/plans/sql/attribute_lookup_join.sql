SELECT i.SalesOrder, i.SalesOrderItem, i.Material, p.ProductType, p.ProductGroup, p.BaseUnit
FROM sales_order_items i LEFT JOIN products p ON p.Product = i.Material
