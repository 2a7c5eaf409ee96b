SELECT DISTINCT lookup_id, asked.objectid, ancestor_id, found.ancestor IS NOT NULL AS is_ancestor
FROM lookups asked
LEFT JOIN ${path_ancestors} found
    ON found.objectid = asked.objectid AND found.ancestor = ancestor_id::VARCHAR
WHERE kind = 'ancestry'
