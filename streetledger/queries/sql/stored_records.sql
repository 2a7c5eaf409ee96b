-- The rows of all fifteen source tables side by side.
SELECT *, if(source_table = 'reestr_objects', objectid, id) AS record_key
FROM (
    SELECT *, 'reestr_objects' AS source_table FROM reestr_objects
    UNION ALL BY NAME SELECT *, 'adm_hierarchy' AS source_table FROM adm_hierarchy
    UNION ALL BY NAME SELECT *, 'addr_obj' AS source_table FROM addr_obj
    UNION ALL BY NAME SELECT *, 'houses' AS source_table FROM houses
    UNION ALL BY NAME SELECT *, 'houses_params' AS source_table FROM houses_params
    UNION ALL BY NAME SELECT * FROM units
    UNION ALL BY NAME SELECT *, 0 AS region FROM type_words
)
