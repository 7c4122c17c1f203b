SELECT Product, ProductDescription FROM product_descriptions WHERE Language = 'EN'
