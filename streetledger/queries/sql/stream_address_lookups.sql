SELECT DISTINCT lookup_id, objectid, objectguid, address,
    objectid IN (SELECT objectid FROM ${scoped_objects}) AS in_scope
FROM (SELECT lookup_id, coalesce(objectid, picked_objectid) AS objectid FROM lookups)
LEFT JOIN reestr_objects USING (objectid)
LEFT JOIN ${full_addresses} USING (objectid)
WHERE objectid IS NOT NULL
