-- The members of each chain below the first that has no vector.
SELECT pair.objectid, ancestor_id, distance
FROM ${hierarchy_closure} pair JOIN ${own_tokens} own ON own.objectid = ancestor_id
QUALIFY bool_and(tokens IS NOT NULL) OVER (PARTITION BY pair.objectid ORDER BY distance)
