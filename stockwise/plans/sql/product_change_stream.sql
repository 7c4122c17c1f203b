WITH versions AS (
    SELECT * EXCLUDE (__metadata), 0 AS is_change, CAST(NULL AS TIMESTAMP) AS landed, CAST(NULL AS BIGINT) AS pno,
        CAST(NULL AS INTEGER) AS prow
    FROM products
    UNION ALL
    SELECT * EXCLUDE (__metadata, page_no, page_row, landed_at), 1, landed_at, page_no, page_row
    FROM product_changes
)
SELECT * EXCLUDE (rn, is_change, landed, pno, prow) FROM (
    SELECT *, row_number() OVER (PARTITION BY Product ORDER BY
        epoch_ms(TRY_CAST(regexp_extract(LastChangeDateTime, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) DESC NULLS LAST,
        is_change DESC, landed DESC NULLS LAST, pno DESC NULLS LAST, prow DESC NULLS LAST,
            Product DESC NULLS LAST,
            ProductType DESC NULLS LAST,
            CreationDate DESC NULLS LAST,
            ProductHierarchy DESC NULLS LAST,
            CreatedByUser DESC NULLS LAST,
            LastChangeDate DESC NULLS LAST,
            LastChangedByUser DESC NULLS LAST,
            LastChangeDateTime DESC NULLS LAST,
            IsMarkedForDeletion DESC NULLS LAST,
            ProductOldID DESC NULLS LAST,
            ProductGroup DESC NULLS LAST,
            BaseUnit DESC NULLS LAST,
            ItemCategoryGroup DESC NULLS LAST,
            Division DESC NULLS LAST,
            VolumeUnit DESC NULLS LAST,
            MaterialVolume DESC NULLS LAST,
            ANPCode DESC NULLS LAST,
            ExternalProductGroup DESC NULLS LAST,
            AuthorizationGroup DESC NULLS LAST) AS rn
    FROM versions
) WHERE rn = 1
