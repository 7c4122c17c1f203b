WITH @{cte_product_dimension},
used AS (
    SELECT p.Product, left(f.ProductHierarchy, 6) AS HierarchyPrefix
    FROM (SELECT DISTINCT Product FROM products) p LEFT JOIN first_sd f ON f.Product = p.Product
),
counts AS (SELECT HierarchyPrefix, count(*) AS Products FROM used GROUP BY HierarchyPrefix)
SELECT c.HierarchyPrefix, l.PH2Name AS ProductHierarchyLevel2Name, CAST(c.Products AS BIGINT) AS Products
FROM counts c LEFT JOIN level2 l ON l.PH2Number = c.HierarchyPrefix
