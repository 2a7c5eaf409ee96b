SELECT asked_at::DATE AS asked_on, count(*) AS n_searches,
    count(*) FILTER (pick.lookup_id NOT IN (SELECT lookup_id FROM ${search_addresses})) AS n_empty,
    count(*) FILTER (rank = 1) AS n_first, count(rank) AS n_top_ten,
    avg(coalesce(1 / rank, 0)) AS mean_reciprocal_rank
FROM (SELECT DISTINCT * FROM lookups WHERE kind = 'search' AND picked_objectid IS NOT NULL) pick
LEFT JOIN ${search_addresses} hit
    ON hit.lookup_id = pick.lookup_id AND hit.objectid = picked_objectid
GROUP BY 1
