SELECT objectid, parentobjid, address
FROM ${past:active_nodes} JOIN ${past:full_addresses} USING (objectid)
