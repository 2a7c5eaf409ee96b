SELECT file_name, member, record_no, version_id, kind, region, table_name,
    map_from_entries(list((column_name, value))) AS texts,
    bool_or(column_type IS NULL) AS unknown_attribute,
    count(value) FILTER (column_name IN ('id', 'objectid') AND column_type IS NOT NULL)
        < if(region = 0 OR table_name = 'reestr_objects', 1, 2) AS missing_key,
    bool_or(value IS NOT NULL AND NOT CASE
        WHEN column_type = 'BIGINT'
            THEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN column_type = 'DATE'
            THEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_cast(value AS DATE) IS NOT NULL
        WHEN column_type = 'BOOLEAN' THEN lower(value) IN ('1', '0', 'true', 'false')
        WHEN column_type = 'VARCHAR' AND column_name = 'objectguid'
            THEN regexp_full_match(lower(value), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
        ELSE true END) AS bad_value
FROM ${xml_attributes}
JOIN ${xml_members} USING (file_name, member)
LEFT JOIN ${stored_columns} USING (table_name, column_name)
WHERE is_kept OR table_name = 'mun_hierarchy'
GROUP BY file_name, member, record_no, version_id, kind, region, table_name
