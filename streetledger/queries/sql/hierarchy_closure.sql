SELECT objectid, member AS ancestor_id, member_level AS ancestor_level, distance
FROM ${chain_members}
WHERE NOT is_endless
