SELECT Product, ProductType, LastChangeDateTime FROM products
WHERE Product > @{cursor} ORDER BY Product LIMIT @{n}
