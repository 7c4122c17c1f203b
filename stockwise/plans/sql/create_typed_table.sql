SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
    CASE WHEN data_type LIKE 'TIMESTAMP%' THEN 'DATETIME'
         WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT') THEN 'BIGINT'
         WHEN data_type IN ('DOUBLE', 'FLOAT') THEN 'FLOAT'
         WHEN data_type = 'BOOLEAN' THEN 'BIT'
         WHEN lower(column_name) LIKE '%description%' OR lower(column_name) LIKE '%name%'
              OR lower(column_name) LIKE '%text%' THEN 'VARCHAR(1000)'
         ELSE 'VARCHAR(100)' END AS sql_type
FROM information_schema.columns
WHERE table_name = 'sales_order_items' AND column_name <> '__metadata'
