SELECT * EXCLUDE (__metadata) FROM products ORDER BY Product LIMIT @{n}
