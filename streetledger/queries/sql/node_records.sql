-- The active records of each node in the table that its level selects, repeats included.
SELECT node.levelid, record.*
FROM (
    SELECT id, objectid, 'addr_obj' AS source_table, name AS title, typename, level
    FROM ${addr_obj} WHERE isactive
    UNION ALL BY NAME
    SELECT id, objectid, 'houses' AS source_table, housenum AS title, housetype AS type_id,
        addtype1, addnum1, addtype2, addnum2
    FROM ${houses} WHERE isactive
    UNION ALL BY NAME
    SELECT id, objectid, source_table, number AS title,
        CASE source_table WHEN 'apartments' THEN aparttype WHEN 'rooms' THEN roomtype END AS type_id
    FROM ${units} WHERE isactive
) record
JOIN ${active_nodes} node ON node.objectid = record.objectid
JOIN ${level_tables} kind ON kind.levelid = node.levelid AND kind.source_table = record.source_table
