SELECT ProductType, ProductGroup, Product FROM products
