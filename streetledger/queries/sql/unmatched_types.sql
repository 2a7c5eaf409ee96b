SELECT levelid, column_name, type_value, count(*) AS n_objects, min(objectid) AS first_objectid
FROM ${type_uses}
WHERE type_value IS NOT NULL AND entry_id IS NULL
GROUP BY ALL
