SELECT *, CAST(row_number() OVER (ORDER BY PH4Number ASC NULLS LAST, PH2Number ASC NULLS LAST, PH2Name ASC NULLS LAST,
        PH3Number ASC NULLS LAST, PH3Name ASC NULLS LAST, PH4Name ASC NULLS LAST) AS BIGINT) AS position
FROM hierarchy_map
