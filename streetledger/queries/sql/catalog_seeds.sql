SELECT entry.objectid, entry.name,
    CASE WHEN NOT is_active THEN 'disabled'
        WHEN entry.objectid NOT IN (SELECT objectid FROM reestr_objects) THEN 'unknown'
        WHEN entry.objectid NOT IN (SELECT objectid FROM reestr_objects WHERE isactive)
            THEN 'retired'
        WHEN node.objectid IS NULL THEN 'unlinked' ELSE 'seed' END AS status,
    objectguid, levelid, parentobjid
FROM scope_catalog entry
LEFT JOIN ${active_nodes} node ON node.objectid = entry.objectid AND is_active
