SELECT Product,
    ProductType,
    CreationDate,
    ProductHierarchy,
    CreatedByUser,
    LastChangeDate,
    LastChangedByUser,
    LastChangeDateTime,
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
