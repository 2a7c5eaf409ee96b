SELECT DISTINCT objectid, unnest(string_split(path, '.')[:-2]) AS ancestor FROM adm_hierarchy
