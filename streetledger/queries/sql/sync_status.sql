SELECT *, version_sync IS NULL OR releases_behind > 0 AS is_stale
FROM (
    SELECT region, version_sync,
        (SELECT max(version_id) FROM releases) AS newest_version,
        (SELECT max(version_id) FROM releases WHERE gar_xml_full_local_file IS NOT NULL)
            AS full_version,
        (SELECT arg_max(gar_xml_full_local_file, version_id) FROM releases) AS full_file,
        (SELECT count(*) FROM releases WHERE coalesce(version_id > version_sync, true))
            AS releases_behind
    FROM sync_state
)
