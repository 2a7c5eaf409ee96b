SELECT record.region, source_table AS table_name, count(*) AS n_rows,
    state.region IS NOT NULL AS is_subscribed, version_sync
FROM ${stored_records} record LEFT JOIN sync_state state ON state.region = record.region
WHERE objectid IS NOT NULL AND record.region <> 1
GROUP BY ALL
