SELECT table_name, attribute, count(*) AS n_records, count(value) AS n_filled,
    coalesce(max(length(value)), 0)::INT AS max_length,
    min(version_id) AS first_version, max(version_id) AS last_version
FROM ${selected_attributes}
GROUP BY ALL
