SELECT ancestor_id AS objectid, ancestor_level AS levelid,
    count(*) FILTER (distance > 0 AND node.levelid BETWEEN 1 AND 8) AS n_places,
    count(*) FILTER (distance > 0 AND node.levelid = 9) AS n_steads,
    count(*) FILTER (node.levelid = 10) AS n_houses,
    count(*) FILTER (node.levelid = 11) AS n_apartments,
    count(*) FILTER (node.levelid = 12) AS n_rooms,
    count(*) FILTER (node.levelid = 17) AS n_carplaces,
    max(distance) AS height
FROM ${hierarchy_closure} pair
JOIN ${active_nodes} node ON node.objectid = pair.objectid
WHERE ancestor_level BETWEEN 1 AND 8
GROUP BY ancestor_id, ancestor_level
