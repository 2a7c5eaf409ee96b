SELECT objectid, objectguid, levelid, object_table,
    parentobjid AS parentobjectid_adm, address AS full_address
FROM ${active_nodes} JOIN ${full_addresses} USING (objectid)
WHERE objectid IN (SELECT objectid FROM ${scope_down} UNION SELECT objectid FROM ${scope_up})
