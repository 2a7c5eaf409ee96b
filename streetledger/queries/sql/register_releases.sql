WITH known AS (
    SELECT *,
        version_id || '_delta.zip' IN (SELECT file_name FROM landed_files) AS has_delta,
        version_id || '_full.zip' IN (SELECT file_name FROM landed_files) AS has_full
    FROM (
        SELECT version_id, export_date, gar_xml_delta_url AS delta_url,
            gar_xml_full_url AS full_url, false AS is_new
        FROM releases
        UNION ALL
        SELECT *, true FROM ${read_manifest}
        WHERE version_id > (SELECT coalesce(max(version_id), 0) FROM releases)
    )
)
SELECT *, CASE
    WHEN version_id > max(version_id) FILTER (has_full) OVER () AND NOT has_delta THEN 'delta'
    WHEN NOT bool_or(has_full) OVER () AND version_id = max(version_id) OVER () THEN 'full'
    END AS needed
FROM known
