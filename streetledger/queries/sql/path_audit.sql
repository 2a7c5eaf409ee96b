SELECT objectid, path AS stored_path, chain_path,
    CASE WHEN path IS NULL THEN 'missing'
        WHEN ends_with(path, '.' || chain_path) THEN 'cut' ELSE 'differs' END AS problem
FROM (
    SELECT objectid, string_agg(ancestor_id::VARCHAR, '.' ORDER BY distance DESC) AS chain_path
    FROM ${hierarchy_closure} GROUP BY objectid
)
JOIN ${current_edges} USING (objectid)
WHERE path IS DISTINCT FROM chain_path
