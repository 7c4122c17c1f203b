WITH batch AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Product ORDER BY
            epoch_ms(TRY_CAST(regexp_extract(LastChangeDateTime, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) DESC NULLS LAST,
            landed_at DESC, page_no DESC, page_row DESC,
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
        FROM product_changes
    ) WHERE rn = 1
)
SELECT * EXCLUDE (__metadata) FROM products WHERE Product NOT IN (SELECT Product FROM batch)
UNION ALL
SELECT * EXCLUDE (__metadata, page_no, page_row, landed_at) FROM batch
