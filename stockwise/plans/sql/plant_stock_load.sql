SELECT DISTINCT * EXCLUDE (__metadata) FROM stock_lines WHERE Plant IN @{plants}
