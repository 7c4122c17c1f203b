-- NULL is written as an empty field, and empty fields read back as NULL.
SELECT nullif(PH2Number, '') AS PH2Number,
    nullif(PH2Name, '') AS PH2Name,
    nullif(PH3Number, '') AS PH3Number,
    nullif(PH3Name, '') AS PH3Name,
    nullif(PH4Number, '') AS PH4Number,
    nullif(PH4Name, '') AS PH4Name
FROM hierarchy_map
