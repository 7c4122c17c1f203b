SELECT * EXCLUDE (rn) FROM (
    SELECT Product, ProductSalesOrg, ProductDistributionChnl, MinimumOrderQuantity, AccountDetnProductGroup,
        DeliveryNoteProcMinDelivQty, ItemCategoryGroup, ProductHierarchy, FirstSalesSpecProductGroup,
        SecondSalesSpecProductGroup, CashDiscountIsDeductible,
        row_number() OVER (PARTITION BY Product ORDER BY ProductSalesOrg ASC NULLS LAST,
                           ProductDistributionChnl ASC NULLS LAST, ProductHierarchy ASC NULLS LAST) AS rn
    FROM product_sales_delivery
) WHERE rn = 1
