WITH counted AS (
    SELECT parentobjid AS place_id, postindex, count(*) AS n_houses
    FROM ${active_nodes} JOIN ${pivot_params} USING (objectid)
    WHERE levelid = 10 AND regexp_full_match(postindex, '[0-9]{6}')
        AND parentobjid IN (SELECT objectid FROM ${active_nodes})
    GROUP BY ALL
)
SELECT place_id, postindex, address AS place_address, n_houses,
    n_houses / sum(n_houses) OVER (PARTITION BY place_id) AS share,
    row_number() OVER (PARTITION BY place_id ORDER BY n_houses DESC, postindex) = 1 AS is_main
FROM counted JOIN ${full_addresses} ON objectid = place_id
