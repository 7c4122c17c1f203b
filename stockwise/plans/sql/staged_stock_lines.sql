-- STG_MaterialStock: stock records without protocol columns, exact repeats once.
SELECT DISTINCT * EXCLUDE (__metadata) FROM stock_lines
