WITH parts AS (
    SELECT *, count(*) OVER (PARTITION BY lookup_id) AS n_parts
    FROM (
        SELECT lookup_id, unnest(list_distinct(typed[:-2])) AS term, false AS is_open
        FROM ${typed_tokens}
        UNION ALL SELECT lookup_id, typed[-1], true FROM ${typed_tokens}
    )
),
hits AS (
    SELECT lookup_id, n_parts, term, is_open, objectid, max(points) AS points
    FROM parts
    JOIN ${token_points}
        ON token[1] = term[1] AND if(is_open, starts_with(token, term), token = term)
    WHERE objectid IN (SELECT objectid FROM ${active_nodes} WHERE levelid BETWEEN 1 AND 8)
    GROUP BY ALL
)
SELECT lookup_id,
    (row_number() OVER (PARTITION BY lookup_id ORDER BY sum(points) DESC, objectid))::INT AS rank,
    objectid, sum(points)::BIGINT AS score
FROM hits
GROUP BY lookup_id, objectid, n_parts
HAVING count(*) = n_parts
QUALIFY rank <= 5
