WITH sides AS (
    SELECT region, table_name, record_key,
        list(DISTINCT fields ORDER BY fields) FILTER (file_name IS NULL) AS in_store,
        list(DISTINCT fields ORDER BY fields) FILTER (file_name IS NOT NULL) AS in_archive
    FROM ${record_texts}
    WHERE (file_name IS NULL OR file_name = (SELECT file_name FROM ${newest_full}))
        AND region IN (
            SELECT region FROM sync_state WHERE region > 0 AND version_sync IS NOT NULL
            INTERSECT
            SELECT region FROM ${select_members} SEMI JOIN ${newest_full} USING (file_name)
            WHERE is_kept)
    GROUP BY ALL
)
SELECT region, table_name, record_key,
    CASE WHEN in_archive IS NULL THEN 'only_store' WHEN in_store IS NULL THEN 'only_archive'
        ELSE 'differs' END AS difference
FROM sides
WHERE in_store IS DISTINCT FROM in_archive
