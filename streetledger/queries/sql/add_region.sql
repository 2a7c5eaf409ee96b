WITH start AS (SELECT max(version_sync) AS watermark FROM sync_state WHERE region = 25),
due AS (
    SELECT version_id, file_name, version_id IS NOT NULL AS has_landed
    FROM ${newest_full} WHERE (FROM start) IS NULL
    UNION ALL
    SELECT version_id, version_id || '_delta.zip', has_delta FROM ${register_releases}
    WHERE version_id > coalesce((FROM start), (SELECT version_id FROM ${newest_full}))
),
plan AS (
    SELECT * FROM due
    QUALIFY bool_and(
        has_landed AND file_name NOT IN (SELECT file_name FROM ${archive_faults} WHERE region = 25)
    ) OVER (ORDER BY version_id)
)
SELECT objectid, objectguid, levelid, createdate, updatedate, isactive, region,
    coalesce((SELECT max(version_id) FROM plan), (FROM start)) AS version_sync
FROM (
    SELECT * FROM reestr_objects WHERE NOT EXISTS (FROM plan WHERE file_name LIKE '%full.zip')
    UNION ALL BY NAME
    SELECT * FROM ${sound_records} SEMI JOIN plan USING (file_name)
    WHERE source_table = 'reestr_objects'
)
WHERE region = 25
QUALIFY rank() OVER (PARTITION BY objectid ORDER BY version_id DESC NULLS LAST) = 1
