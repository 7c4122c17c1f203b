SELECT 'Product' AS column_name,
    CASE WHEN CASE WHEN max(length(Product)) IS NULL THEN 70 ELSE greatest(50, max(length(Product)) + 20) END <= 1000 THEN 'VARCHAR(' || CAST(CASE WHEN max(length(Product)) IS NULL THEN 70 ELSE greatest(50, max(length(Product)) + 20) END AS VARCHAR) || ')' ELSE 'VARCHAR(MAX)' END AS sql_type,
    CAST(CASE WHEN CASE WHEN max(length(Product)) IS NULL THEN 70 ELSE greatest(50, max(length(Product)) + 20) END <= 1000 THEN CASE WHEN max(length(Product)) IS NULL THEN 70 ELSE greatest(50, max(length(Product)) + 20) END END AS INTEGER) AS width
FROM product_descriptions
UNION ALL
SELECT 'Language' AS column_name,
    CASE WHEN CASE WHEN max(length(Language)) IS NULL THEN 70 ELSE greatest(50, max(length(Language)) + 20) END <= 1000 THEN 'VARCHAR(' || CAST(CASE WHEN max(length(Language)) IS NULL THEN 70 ELSE greatest(50, max(length(Language)) + 20) END AS VARCHAR) || ')' ELSE 'VARCHAR(MAX)' END AS sql_type,
    CAST(CASE WHEN CASE WHEN max(length(Language)) IS NULL THEN 70 ELSE greatest(50, max(length(Language)) + 20) END <= 1000 THEN CASE WHEN max(length(Language)) IS NULL THEN 70 ELSE greatest(50, max(length(Language)) + 20) END END AS INTEGER) AS width
FROM product_descriptions
UNION ALL
SELECT 'ProductDescription' AS column_name,
    CASE WHEN CASE WHEN max(length(ProductDescription)) IS NULL THEN 70 ELSE greatest(50, max(length(ProductDescription)) + 20) END <= 1000 THEN 'VARCHAR(' || CAST(CASE WHEN max(length(ProductDescription)) IS NULL THEN 70 ELSE greatest(50, max(length(ProductDescription)) + 20) END AS VARCHAR) || ')' ELSE 'VARCHAR(MAX)' END AS sql_type,
    CAST(CASE WHEN CASE WHEN max(length(ProductDescription)) IS NULL THEN 70 ELSE greatest(50, max(length(ProductDescription)) + 20) END <= 1000 THEN CASE WHEN max(length(ProductDescription)) IS NULL THEN 70 ELSE greatest(50, max(length(ProductDescription)) + 20) END END AS INTEGER) AS width
FROM product_descriptions
