"""Readers: landed Parquet extracts, JSON page envelopes, keyset-paged scans, delimited files, date ranges."""
