SELECT * REPLACE (replace(source_table, 'mun_hierarchy', 'adm_hierarchy') AS source_table)
FROM (SELECT * FROM ${snapshot_records} WHERE source_table <> 'adm_hierarchy')
