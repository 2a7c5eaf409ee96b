SELECT max(version_id) AS version_id, max(version_id) || '_full.zip' AS file_name
FROM ${register_releases}
WHERE has_full
