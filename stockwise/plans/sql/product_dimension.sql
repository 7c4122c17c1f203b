WITH @{cte_product_dimension}
SELECT * FROM product_dim
