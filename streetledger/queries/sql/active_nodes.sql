SELECT DISTINCT
    entry.objectid, entry.objectguid, entry.levelid,
    CASE WHEN entry.levelid BETWEEN 1 AND 8 THEN 'gar_addresses'
        ELSE 'gar_' || kind.source_table END AS object_table,
    edge.parentobjid, entry.region
FROM ${reestr_objects} entry
JOIN ${current_edges} edge ON edge.objectid = entry.objectid
LEFT JOIN ${level_tables} kind ON kind.levelid = entry.levelid
WHERE entry.isactive
