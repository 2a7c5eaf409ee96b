SELECT token, objectid, before.weight AS old_weight, later.weight AS new_weight
FROM ${search_index} before FULL JOIN ${updated:search_index} later USING (token, objectid)
WHERE old_weight IS DISTINCT FROM new_weight
