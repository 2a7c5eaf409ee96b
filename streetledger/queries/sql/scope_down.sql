SELECT objectid, levelid, parentobjid,
    arg_min(member, distance) AS nearest_seed, min(distance) AS distance
FROM ${chain_members} JOIN ${active_nodes} USING (objectid)
WHERE member IN (SELECT objectid FROM scope_catalog WHERE is_active)
GROUP BY objectid, levelid, parentobjid
