SELECT source_table, id, level, shortname, name, description, isactive, version_id AS from_version
FROM ${updated_records}
WHERE region = 0
