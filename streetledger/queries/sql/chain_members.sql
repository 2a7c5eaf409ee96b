-- Each node with each member of its chain once, also if the chain is endless.
WITH RECURSIVE walk AS (
    SELECT objectid, objectid AS member, levelid, parentobjid, [objectid] AS seen
    FROM ${active_nodes}
    UNION ALL
    SELECT walk.objectid, up.objectid, up.levelid, up.parentobjid, list_append(seen, up.objectid)
    FROM walk JOIN ${active_nodes} up ON up.objectid = walk.parentobjid
    WHERE NOT list_contains(seen, up.objectid)
)
SELECT objectid, member, levelid AS member_level, parentobjid AS member_parent,
    (len(seen) - 1)::INT AS distance,
    bool_or(coalesce(list_contains(seen, parentobjid), false)) OVER (PARTITION BY objectid)
        AS is_endless
FROM walk
