SELECT entry.region,
    CASE WHEN entry.levelid BETWEEN 1 AND 8 THEN 'gar_addresses'
        ELSE coalesce('gar_' || kind.source_table, 'other') END AS object_table,
    count(*) AS n_objects, count(*) FILTER (entry.isactive) AS n_active,
    count(node.objectid) AS n_nodes, count(node.detail_id) AS n_detailed
FROM (SELECT DISTINCT * FROM reestr_objects) entry
LEFT JOIN ${level_tables} kind ON kind.levelid = entry.levelid
LEFT JOIN ${object_details} node ON node.objectid = entry.objectid
GROUP BY 1, 2
