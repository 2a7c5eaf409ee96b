WITH registered AS (SELECT DISTINCT objectid, coalesce(isactive, false) AS live FROM reestr_objects)
SELECT DISTINCT objectid, 'unregistered' AS problem
FROM ${stored_records} ANTI JOIN registered USING (objectid) WHERE objectid IS NOT NULL
UNION ALL SELECT objectid, 'no_edge'
FROM registered ANTI JOIN ${current_edges} USING (objectid) WHERE live
UNION ALL SELECT objectid, 'retired_but_linked'
FROM registered SEMI JOIN ${current_edges} USING (objectid) WHERE NOT live
UNION ALL SELECT objectid, 'several_edges'
FROM adm_hierarchy WHERE isactive GROUP BY objectid HAVING count(DISTINCT id) > 1
UNION ALL SELECT objectid, 'unknown_parent'
FROM ${active_nodes} WHERE parentobjid > 0 AND parentobjid NOT IN (SELECT objectid FROM registered)
UNION ALL SELECT objectid, 'no_detail'
FROM ${detailed_nodes} WHERE object_table IS NOT NULL AND id IS NULL
UNION ALL SELECT objectid, 'level_mismatch'
FROM ${detailed_nodes} WHERE source_table = 'addr_obj' AND level IS DISTINCT FROM levelid
