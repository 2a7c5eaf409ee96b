SELECT house.objectid, ancestor_id AS city_id, city.title AS city_name, address,
    (SELECT count(*) FROM ${active_nodes} flat
        WHERE flat.levelid = 11 AND flat.parentobjid = house.objectid) AS n_apartments
FROM ${active_nodes} house
JOIN ${hierarchy_closure} pair ON pair.objectid = house.objectid AND ancestor_level = 5
JOIN ${object_details} city ON city.objectid = ancestor_id
JOIN ${full_addresses} rendered ON rendered.objectid = house.objectid
WHERE house.levelid = 10
QUALIFY row_number() OVER (PARTITION BY house.objectid ORDER BY distance) = 1
