WITH RECURSIVE retired AS (
    SELECT objectid FROM addr_obj EXCEPT SELECT objectid FROM addr_obj WHERE isactive
),
heirs AS (
    SELECT DISTINCT actual.objectid, linked.objectid AS heir
    FROM (
        SELECT objectid, nextid FROM addr_obj SEMI JOIN retired USING (objectid) WHERE isactual
        QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC) = 1
    ) actual
    JOIN addr_obj linked ON linked.id = actual.nextid
),
walk AS (
    SELECT objectid, objectid AS place, [objectid] AS seen FROM retired
    UNION ALL
    SELECT walk.objectid, heir, list_append(seen, heir)
    FROM walk JOIN heirs ON heirs.objectid = place WHERE NOT list_contains(seen, heir)
)
SELECT objectid, place AS successor_id, (len(seen) - 1)::INT AS hops
FROM retired
LEFT JOIN (SELECT * FROM walk WHERE place NOT IN (SELECT objectid FROM retired)) USING (objectid)
