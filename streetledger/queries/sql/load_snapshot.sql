SELECT region, table_name, version_id, record_key, fields
FROM ${record_texts}
SEMI JOIN (SELECT * FROM ${sync_plan} WHERE kind = 'full') USING (region, file_name)
