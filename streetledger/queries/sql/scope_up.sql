SELECT objectid, levelid, parentobjid
FROM ${active_nodes} ANTI JOIN scope_catalog USING (objectid)
WHERE objectid IN (
    SELECT member FROM ${chain_members} JOIN scope_catalog USING (objectid) WHERE is_active)
