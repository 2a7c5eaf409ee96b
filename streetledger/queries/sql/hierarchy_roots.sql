WITH on_cycle AS (SELECT objectid FROM ${chain_members} WHERE member_parent = objectid)
SELECT objectid, arg_max(member, distance) AS top_id, max(distance) AS depth,
    if(arg_max(coalesce(member_parent, 0), distance) = 0, 'rooted', 'cut') AS status
FROM ${chain_members} WHERE NOT is_endless GROUP BY objectid
UNION ALL
SELECT objectid, min(member), NULL, if(min(distance) = 0, 'in_cycle', 'below_cycle')
FROM ${chain_members} WHERE member IN (SELECT objectid FROM on_cycle) GROUP BY objectid
