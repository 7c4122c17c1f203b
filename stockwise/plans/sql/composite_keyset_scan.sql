SELECT * EXCLUDE (rn) FROM (
    SELECT BillingDocument, BillingDocumentItem, SalesOrganization, Material, BillingQuantity, BillingQuantityUnit,
        NetAmount, TransactionCurrency, ReferenceSDDocument, BillingDocumentDate, CreationDate, CreationTime,
        page_no, page_row,
        row_number() OVER (PARTITION BY BillingDocument, BillingDocumentItem ORDER BY page_no, page_row) AS rn
    FROM billing_items
) WHERE rn = 1
