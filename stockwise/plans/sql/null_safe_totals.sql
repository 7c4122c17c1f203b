WITH @{cte_purchase_lines}
SELECT PurchasingDocument, PurchasingDocumentItem,
    CAST(sum(committed) AS DECIMAL(38,3)) AS CommittedSum,
    CAST(sum(coalesce(committed, 0)) AS DECIMAL(38,3)) AS CommittedSumZero,
    CAST(sum(ordered) AS DECIMAL(38,3)) AS OrderedSum,
    CAST(count(*) AS BIGINT) AS LineCount
FROM lines
GROUP BY PurchasingDocument, PurchasingDocumentItem
