WITH due AS (
    SELECT region, 'full' AS kind, (SELECT version_id FROM ${newest_full}) AS version_id
    FROM sync_state WHERE version_sync IS NULL
    UNION ALL
    SELECT region, 'delta', version_id
    FROM sync_state JOIN ${register_releases}
        ON version_id > coalesce(version_sync, (SELECT version_id FROM ${newest_full}))
),
named AS (SELECT *, version_id || '_' || kind || '.zip' AS file_name FROM due)
SELECT *, (row_number() OVER (PARTITION BY region ORDER BY version_id))::INT AS step,
    CASE WHEN NOT EXISTS (FROM landed_files WHERE file_name = named.file_name) THEN 'missing'
        WHEN EXISTS (
            FROM ${archive_faults} WHERE file_name = named.file_name AND region = named.region
        ) THEN 'faulty' END AS reason
FROM named
