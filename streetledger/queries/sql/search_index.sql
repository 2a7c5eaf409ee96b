SELECT token, objectid, min(weight) AS weight, min(pos) AS first_pos, count(*)::INT AS n_times,
    count(*) OVER (PARTITION BY token) AS n_objects
FROM ${vector_entries}
GROUP BY token, objectid
