SELECT 'one_parent' AS rule, objectid::VARCHAR AS value, count(*) AS n
FROM (SELECT DISTINCT objectid, parentobjid FROM adm_hierarchy WHERE isactive)
SEMI JOIN ${scoped_objects} USING (objectid) GROUP BY objectid HAVING count(*) > 1
UNION ALL SELECT 'one_detail', objectid::VARCHAR, count(*)
FROM ${node_records} SEMI JOIN ${scoped_objects} USING (objectid)
GROUP BY objectid HAVING count(*) > 1
UNION ALL SELECT 'unique_guid', objectguid, count(*)
FROM ${scoped_objects} GROUP BY objectguid HAVING count(objectguid) > 1
UNION ALL SELECT 'known_version', version_sync::VARCHAR, count(*)
FROM sync_state ANTI JOIN releases ON version_id = version_sync
WHERE version_sync IS NOT NULL GROUP BY version_sync
