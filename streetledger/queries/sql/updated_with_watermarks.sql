SELECT record.*, version_after AS version_sync
FROM ${updated_records} record LEFT JOIN ${advance_watermarks} USING (region)
