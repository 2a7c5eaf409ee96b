SELECT region, source_table AS table_name, count(*) AS n_rows,
    count(DISTINCT record_key) AS n_keys, count(*) FILTER (isactive) AS n_active, version_sync
FROM ${updated_with_watermarks}
GROUP BY ALL
