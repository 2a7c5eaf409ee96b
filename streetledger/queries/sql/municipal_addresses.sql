SELECT objectid, region, parentobjid, address
FROM ${municipal:active_nodes} JOIN ${municipal:full_addresses} USING (objectid)
