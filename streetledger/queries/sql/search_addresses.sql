SELECT lookup_id,
    (row_number() OVER (PARTITION BY lookup_id ORDER BY sum(points) DESC, objectid))::INT AS rank,
    objectid, sum(points)::BIGINT AS score
FROM ${search_terms} JOIN ${token_points} ON token = term
GROUP BY lookup_id, objectid, n_terms
HAVING count(*) = n_terms
QUALIFY rank <= 10
