SELECT d.Product, d.ProductSalesOrg, d.ProductDistributionChnl, d.ProductHierarchy, m.PH2Name AS ProductHierarchyLevel2Name
FROM product_sales_delivery d
LEFT JOIN (SELECT DISTINCT PH2Number, PH2Name FROM hierarchy_map) m
  ON length(d.ProductHierarchy) >= 6 AND left(d.ProductHierarchy, 6) = m.PH2Number
