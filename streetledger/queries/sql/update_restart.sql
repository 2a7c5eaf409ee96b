SELECT id, objectid, parentobjid, path, startdate, enddate, isactive, region, version_sync
FROM ${updated_with_watermarks}
WHERE source_table = 'adm_hierarchy'
