SELECT * EXCLUDE (__metadata) FROM stock_lines WHERE coalesce(trim(StorageLocation, ' '), '') = ''
