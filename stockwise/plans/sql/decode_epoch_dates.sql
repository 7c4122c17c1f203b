SELECT Product,
    ProductType,
    epoch_ms(TRY_CAST(regexp_extract(CreationDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS CreationDate,
    ProductHierarchy,
    CreatedByUser,
    epoch_ms(TRY_CAST(regexp_extract(LastChangeDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS LastChangeDate,
    LastChangedByUser,
    epoch_ms(TRY_CAST(regexp_extract(LastChangeDateTime, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS LastChangeDateTime,
    IsMarkedForDeletion,
    ProductOldID,
    ProductGroup,
    BaseUnit,
    ItemCategoryGroup,
    Division,
    VolumeUnit,
    MaterialVolume,
    ANPCode,
    ExternalProductGroup,
    AuthorizationGroup
FROM products
