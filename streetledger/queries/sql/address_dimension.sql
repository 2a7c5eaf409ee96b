WITH nearest AS (
    SELECT pair.objectid, ancestor_id, title,
        CASE WHEN ancestor_level = 1 THEN 'subject' WHEN ancestor_level IN (2, 3) THEN 'district'
            WHEN ancestor_level IN (4, 5, 6) THEN 'locality'
            WHEN ancestor_level IN (7, 8) THEN 'street' WHEN ancestor_level = 10 THEN 'house'
        END AS part
    FROM ${hierarchy_closure} pair
    JOIN ${object_details} detail ON detail.objectid = pair.ancestor_id
    QUALIFY row_number() OVER (PARTITION BY pair.objectid, part ORDER BY distance) = 1
)
SELECT objectid, levelid,
    max(ancestor_id) FILTER (part = 'subject') AS subject_id,
    max(title) FILTER (part = 'subject') AS subject_name,
    max(ancestor_id) FILTER (part = 'district') AS district_id,
    max(title) FILTER (part = 'district') AS district_name,
    max(ancestor_id) FILTER (part = 'locality') AS locality_id,
    max(title) FILTER (part = 'locality') AS locality_name,
    max(ancestor_id) FILTER (part = 'street') AS street_id,
    max(title) FILTER (part = 'street') AS street_name,
    max(ancestor_id) FILTER (part = 'house') AS house_id,
    max(title) FILTER (part = 'house') AS housenum
FROM nearest JOIN ${active_nodes} USING (objectid)
GROUP BY ALL
