SELECT entry.objectid, address, form.full_address AS street_address, vector,
    (SELECT count(*) FROM ${descendants} WHERE seed = entry.objectid) AS n_below,
    (SELECT count(*) FROM ${ancestors_of_all} WHERE seed = entry.objectid) AS n_above,
    found.ancestor IS NOT NULL AS parent_in_path
FROM scope_catalog entry
LEFT JOIN ${full_addresses} USING (objectid)
LEFT JOIN ${search_vectors} USING (objectid)
LEFT JOIN ${active_nodes} node USING (objectid)
LEFT JOIN ${all_address_forms} form ON form.objectid = entry.objectid AND address_format = 3
LEFT JOIN ${path_ancestors} found
    ON found.objectid = entry.objectid AND found.ancestor = node.parentobjid::VARCHAR
