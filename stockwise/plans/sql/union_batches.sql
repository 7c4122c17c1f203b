SELECT * EXCLUDE (__metadata) FROM stock_lines WHERE Plant < '3000'
UNION ALL
SELECT * EXCLUDE (__metadata) REPLACE (CAST(NULL AS VARCHAR) AS Batch) FROM stock_lines
WHERE NOT (Plant < '3000') OR Plant IS NULL
