WITH versions AS (
    SELECT * EXCLUDE (__metadata), 0 AS is_change, NULL AS landed_at, NULL AS page_no, NULL AS page_row
    FROM products
    UNION ALL BY NAME
    SELECT * EXCLUDE (__metadata), 1 AS is_change
    FROM product_changes
), dated AS (
    SELECT *, CAST(epoch_ms(TRY_CAST(regexp_extract(LastChangeDateTime, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS TIMESTAMP) AS ValidFrom
    FROM versions
), kept AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY Product, ValidFrom ORDER BY
        is_change DESC, landed_at DESC NULLS LAST, page_no DESC NULLS LAST, page_row DESC NULLS LAST,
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
        AuthorizationGroup DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (is_change, landed_at, page_no, page_row),
    lead(ValidFrom) OVER (PARTITION BY Product ORDER BY ValidFrom) AS ValidTo,
    lead(ValidFrom) OVER (PARTITION BY Product ORDER BY ValidFrom) IS NULL AS IsCurrent
FROM kept
