SELECT version_id, table_name, column_name,
    if(table_name IN (SELECT table_name FROM ${init_store}), 'new_column', 'new_table') AS drift,
    count(DISTINCT (file_name, member, record_no)) AS n_records, count(DISTINCT region) AS n_regions
FROM ${selected_attributes} ANTI JOIN ${init_store} USING (table_name, column_name)
WHERE kind = 'delta'
GROUP BY version_id, table_name, column_name
