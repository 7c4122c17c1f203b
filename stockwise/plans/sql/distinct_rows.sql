SELECT DISTINCT * FROM sales_orders
