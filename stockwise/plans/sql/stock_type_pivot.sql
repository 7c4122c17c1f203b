WITH @{cte_stock_groups}
SELECT * FROM stock_groups
