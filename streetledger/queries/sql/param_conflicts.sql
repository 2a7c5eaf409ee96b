SELECT objectid, typeid, n_records, n_values, id AS chosen_id, value AS chosen_value
FROM (
    SELECT objectid, typeid, count(*) AS n_records, count(DISTINCT value) AS n_values
    FROM ${valid_params} GROUP BY ALL
)
JOIN ${served_params} USING (objectid, typeid)
WHERE n_values > 1
