WITH sampled AS (SELECT * FROM ${init_store} WHERE column_name <> 'region'),
layout AS (
    SELECT table_name, column_name, data_type FROM sampled
    UNION ALL
    SELECT named.table_name, column_name, if(column_name = 'objectguid', 'uuid', lower(column_type))
    FROM (
        SELECT table_name FROM ${init_store} UNION SELECT table_name FROM ${stored_columns}
    ) named
    JOIN ${stored_columns} usual
        ON usual.table_name = if(named.table_name LIKE '%_params', 'houses_params', named.table_name)
    WHERE named.table_name NOT IN (SELECT table_name FROM sampled)
),
members AS (
    SELECT * FROM ${xml_members}
    WHERE is_kept OR (table_name, region > 0) IN (SELECT table_name, is_regional FROM ${init_store})
),
records AS (
    SELECT file_name, region, table_name,
        try_cast(max(value) FILTER (
            column_name = if(table_name = 'reestr_objects', 'objectid', 'id')) AS BIGINT) AS key,
        bool_or(column_name = 'isactive' AND lower(value) IN ('1', 'true')) AS isactive,
        count(value) FILTER (column_name IN ('id', 'objectid')) AS n_key_columns,
        bool_and(data_type IS NOT NULL AND (value IS NULL OR CASE data_type
            WHEN 'bigint' THEN try_cast(value AS BIGINT) IS NOT NULL
            WHEN 'date' THEN try_cast(value AS DATE) IS NOT NULL
            WHEN 'boolean' THEN try_cast(value AS BOOLEAN) IS NOT NULL
            WHEN 'uuid' THEN try_cast(value AS UUID) IS NOT NULL ELSE true END)) AS fits
    FROM ${xml_attributes}
    JOIN members USING (file_name, member)
    LEFT JOIN layout USING (table_name, column_name)
    GROUP BY file_name, member, record_no, region, table_name
),
faulty AS (
    SELECT region, file_name FROM members WHERE NOT is_well_formed
    UNION
    SELECT region, file_name FROM records
    WHERE NOT fits OR n_key_columns < (
        SELECT count(*) FROM layout
        WHERE table_name = records.table_name AND column_name IN ('id', 'objectid'))
),
archives AS (
    SELECT version_id, file_name, true AS has_landed FROM ${newest_full}
    UNION ALL
    SELECT version_id, version_id || '_delta.zip', has_delta FROM ${register_releases}
    WHERE version_id > (SELECT version_id FROM ${newest_full})
),
regions AS (
    SELECT region FROM ${xml_members} SEMI JOIN ${newest_full} USING (file_name) UNION SELECT 0
),
plan AS (
    SELECT region, version_id, file_name FROM regions, archives
    QUALIFY bool_and(has_landed AND (region, file_name) NOT IN (FROM faulty))
        OVER (PARTITION BY region ORDER BY version_id)
),
shipped AS (
    SELECT region, table_name, max(version_id) AS last_version
    FROM members JOIN plan USING (region, file_name, version_id) WHERE region = 0 GROUP BY ALL
)
SELECT region, table_name, count(*) AS n_rows, count(DISTINCT key) AS n_keys,
    count(*) FILTER (isactive) AS n_active,
    (SELECT max(version_id) FROM plan WHERE plan.region = stored.region) AS version_sync
FROM (
    SELECT * FROM records
    JOIN plan USING (region, file_name)
    LEFT JOIN shipped USING (region, table_name)
    QUALIFY version_id
        = coalesce(last_version, max(version_id) OVER (PARTITION BY region, table_name, key))
) stored
GROUP BY region, table_name
