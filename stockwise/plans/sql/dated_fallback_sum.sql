WITH @{cte_purchase_lines}
SELECT PurchasingDocument, PurchasingDocumentItem,
    CAST(sum(effective) AS DECIMAL(38,3)) AS EffectiveQty,
    CAST(coalesce(sum(effective) FILTER (WHERE day >= @{as_of}), 0) AS DECIMAL(38,3)) AS FutureEffectiveQty
FROM lines
GROUP BY PurchasingDocument, PurchasingDocumentItem
