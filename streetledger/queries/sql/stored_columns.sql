-- The columns, with their types, that each source table may fill.
SELECT unnest(tables) AS table_name, column_name, column_type
FROM (
    SELECT ['reestr_objects'] AS tables, * FROM (DESCRIBE reestr_objects)
    UNION ALL SELECT ['adm_hierarchy', 'mun_hierarchy'], * FROM (DESCRIBE adm_hierarchy)
    UNION ALL SELECT ['addr_obj'], * FROM (DESCRIBE addr_obj)
    UNION ALL SELECT ['houses'], * FROM (DESCRIBE houses)
    UNION ALL SELECT ['houses_params'], * FROM (DESCRIBE houses_params)
    UNION ALL SELECT ['steads', 'apartments', 'rooms', 'carplaces'], * FROM (DESCRIBE units)
    UNION ALL SELECT ['addr_obj_types', 'house_types', 'apartment_types', 'room_types',
        'param_types', 'object_levels'], * FROM (DESCRIBE type_words)
)
WHERE column_name NOT IN ('region', 'source_table')
