WITH moved AS (
    SELECT region, version_sync AS version_before,
        coalesce(max(version_id), version_sync) AS version_after, count(step) AS n_applied
    FROM sync_state LEFT JOIN ${sync_plan} USING (region)
    GROUP BY region, version_sync
)
SELECT moved.*, due.version_id AS blocked_at, due.reason
FROM moved LEFT JOIN ${due_archives} due ON due.region = moved.region AND due.step = n_applied + 1
