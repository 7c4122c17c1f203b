WITH @{cte_future_demand}
SELECT * FROM future
