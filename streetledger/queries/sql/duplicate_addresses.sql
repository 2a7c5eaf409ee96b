SELECT levelid, lower(address) AS address_key, count(*) AS n_objects,
    count(DISTINCT parentobjid) AS n_parents,
    min(objectid) AS first_objectid, max(objectid) AS last_objectid
FROM ${detailed_nodes}
JOIN ${full_addresses} USING (objectid)
JOIN ${hierarchy_roots} USING (objectid)
WHERE levelid IN (9, 10, 11, 12, 17) AND id IS NOT NULL AND address IS NOT NULL
    AND top_id IN (SELECT objectid FROM ${active_nodes} WHERE levelid = 1)
GROUP BY ALL
HAVING count(*) > 1
