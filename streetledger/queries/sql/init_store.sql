SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY attribute NULLS LAST))::INT AS position,
    CASE WHEN attribute IS NULL THEN 'int'
        WHEN contains(column_name, 'date') THEN 'date'
        WHEN regexp_matches(column_name, 'guid|adrobjectid') THEN 'uuid'
        WHEN starts_with(column_name, 'isa') THEN 'boolean'
        WHEN contains(column_name, 'name') THEN 'text'
        WHEN regexp_matches(column_name, 'id|level|type') THEN 'bigint'
        ELSE 'text' END AS data_type,
    region = 2 AS is_regional
FROM (
    SELECT file_name, region, table_name, attribute, column_name FROM ${selected_attributes}
    UNION
    SELECT file_name, region, table_name, NULL, 'region' FROM ${select_members} WHERE region = 2
)
SEMI JOIN ${newest_full} USING (file_name)
WHERE region IN (0, 2)
