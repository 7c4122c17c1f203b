SELECT DISTINCT PH2Number AS ProductHierarchyLevel2Code, PH2Name AS ProductHierarchyLevel2Name
FROM hierarchy_map
ORDER BY ProductHierarchyLevel2Code ASC NULLS LAST, ProductHierarchyLevel2Name ASC NULLS LAST
