SELECT record.*, plan.step
FROM ${sound_records} record JOIN ${sync_plan} plan USING (region, file_name)
WHERE source_table <> 'mun_hierarchy'
