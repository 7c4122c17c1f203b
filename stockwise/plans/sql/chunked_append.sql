SELECT * EXCLUDE (__metadata) FROM sales_order_items
