SELECT file_name, member, version_id, kind, region, table_name, is_kept
FROM ${xml_members}
WHERE table_name <> '' AND NOT regexp_matches(member, 'NORMATIVE_DOCS|MUN_HIERARCHY|CHANGE_HISTORY')
