"""Writers: typed table creation, full refresh, append, delimited exports and keyed upsert."""
