SELECT dataset AS table_name, TRY_CAST(record ->> 'Id' AS INTEGER) AS Id, record ->> 'Name' AS Name
FROM current_records
WHERE dataset IN ('universities', 'courses', 'subjects')
