-- '' becomes NULL; AuthorizationGroup holds only '' and is dropped.
SELECT nullif(Product, '') AS Product,
    nullif(ProductType, '') AS ProductType,
    nullif(CreationDate, '') AS CreationDate,
    nullif(ProductHierarchy, '') AS ProductHierarchy,
    nullif(CreatedByUser, '') AS CreatedByUser,
    nullif(LastChangeDate, '') AS LastChangeDate,
    nullif(LastChangedByUser, '') AS LastChangedByUser,
    nullif(LastChangeDateTime, '') AS LastChangeDateTime,
    IsMarkedForDeletion,
    nullif(ProductOldID, '') AS ProductOldID,
    nullif(ProductGroup, '') AS ProductGroup,
    nullif(BaseUnit, '') AS BaseUnit,
    nullif(ItemCategoryGroup, '') AS ItemCategoryGroup,
    nullif(Division, '') AS Division,
    nullif(VolumeUnit, '') AS VolumeUnit,
    nullif(MaterialVolume, '') AS MaterialVolume,
    nullif(ANPCode, '') AS ANPCode,
    nullif(ExternalProductGroup, '') AS ExternalProductGroup
FROM products
