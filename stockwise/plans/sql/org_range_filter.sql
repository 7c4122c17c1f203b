SELECT * FROM sales_orders WHERE SalesOrganization >= '7500' AND SalesOrganization < '7600'
