-- The pattern for a well-formed member covers the published shape: a root around flat records.
SELECT *, CASE WHEN region = 0
    THEN table_name IN ('addr_obj_types', 'house_types', 'apartment_types', 'room_types',
        'param_types', 'object_levels')
    ELSE table_name IN ('reestr_objects', 'adm_hierarchy', 'addr_obj', 'houses', 'houses_params',
        'steads', 'apartments', 'rooms', 'carplaces') END AS is_kept
FROM (
    SELECT file_name, member, body,
        try_cast(split_part(file_name, '_', 1) AS BIGINT) AS version_id,
        regexp_extract(file_name, 'full|delta') AS kind,
        if(contains(member, '/'), try_cast(regexp_extract(member, '^(\d+)/', 1) AS BIGINT), 0)
            AS region,
        lower(regexp_extract(member, 'AS_(.*?)_\d', 1)) AS table_name,
        regexp_full_match(body, '\x{FEFF}?(<\?xml[^>]*>)?\s*(<\w+\s*/>|<\w+>'
            || '(\s*<\w+(\s+\w+="[^"<]*")*\s*/>)*\s*</\w+>)\s*') AS is_well_formed
    FROM landed_files
    WHERE regexp_full_match(file_name, '\d+_(full|delta)\.zip') AND ends_with(member, '.XML')
)
WHERE region IS NOT NULL
