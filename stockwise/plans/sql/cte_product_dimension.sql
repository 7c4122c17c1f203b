-- Products with English description, first sales hierarchy and its level-2 names.
first_sd AS (
    SELECT Product, ProductHierarchy FROM (
        SELECT Product, ProductHierarchy,
            row_number() OVER (PARTITION BY Product ORDER BY ProductSalesOrg ASC NULLS LAST,
                               ProductDistributionChnl ASC NULLS LAST, ProductHierarchy ASC NULLS LAST) AS rn
        FROM product_sales_delivery
    ) WHERE rn = 1
),
level2 AS (
    SELECT DISTINCT PH2Number, PH2Name FROM hierarchy_map
),
product_dim AS (
    SELECT p.Product AS Material, d.ProductDescription, p.ProductGroup AS MaterialGroupCode, p.ProductType,
        f.ProductHierarchy, l.PH2Name AS ProductHierarchyLevel2Name
    FROM (SELECT DISTINCT Product, ProductGroup, ProductType FROM products) p
    LEFT JOIN (SELECT Product, ProductDescription FROM product_descriptions WHERE Language = 'EN') d
        ON d.Product = p.Product
    LEFT JOIN first_sd f ON f.Product = p.Product
    LEFT JOIN level2 l ON length(f.ProductHierarchy) >= 6 AND left(f.ProductHierarchy, 6) = l.PH2Number
)
