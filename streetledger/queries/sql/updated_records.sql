WITH shipped AS (
    SELECT table_name AS source_table, max(step) AS last_step
    FROM ${select_members} JOIN ${sync_plan} USING (region, file_name)
    WHERE region = 0 AND is_kept
    GROUP BY ALL
)
SELECT * FROM ${record_versions} LEFT JOIN shipped USING (source_table)
QUALIFY step = coalesce(last_step, max(step) OVER (PARTITION BY source_table, region, record_key))
