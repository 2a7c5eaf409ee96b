SELECT objectid, before.address AS old_address, later.address AS new_address,
    CASE WHEN old_address IS NULL THEN 'gained' WHEN new_address IS NULL THEN 'lost'
        ELSE 'changed' END AS change
FROM ${full_addresses} before FULL JOIN ${updated:full_addresses} later USING (objectid)
WHERE old_address IS DISTINCT FROM new_address
