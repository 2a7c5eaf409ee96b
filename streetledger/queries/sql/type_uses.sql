-- Each type column of each detail, with the dictionary entry that it finds.
WITH uses AS (
    SELECT objectid, levelid, 0 AS slot, 'typename' AS column_name, typename AS type_value,
        'addr_obj_types' AS dictionary
    FROM ${detailed_nodes} WHERE source_table = 'addr_obj'
    UNION ALL SELECT objectid, levelid, 0, 'housetype', type_id::VARCHAR, 'house_types'
    FROM ${detailed_nodes} WHERE source_table = 'houses'
    UNION ALL SELECT objectid, levelid, 1, 'addtype1', addtype1::VARCHAR, 'house_types'
    FROM ${detailed_nodes} WHERE source_table = 'houses'
    UNION ALL SELECT objectid, levelid, 2, 'addtype2', addtype2::VARCHAR, 'house_types'
    FROM ${detailed_nodes} WHERE source_table = 'houses'
    UNION ALL SELECT objectid, levelid, 0, 'aparttype', type_id::VARCHAR, 'apartment_types'
    FROM ${detailed_nodes} WHERE source_table = 'apartments'
    UNION ALL SELECT objectid, levelid, 0, 'roomtype', type_id::VARCHAR, 'room_types'
    FROM ${detailed_nodes} WHERE source_table = 'rooms'
)
SELECT uses.*, word.id AS entry_id, lower(word.name) AS full_word,
    lower(word.shortname || if(regexp_matches(word.shortname, '[-.]|парк|край'), '', '.'))
        AS short_word
FROM uses
LEFT JOIN ${type_words} word ON word.source_table = uses.dictionary AND if(
    uses.column_name = 'typename',
    word.level = uses.levelid AND word.shortname = uses.type_value,
    word.id::VARCHAR = uses.type_value)
QUALIFY row_number() OVER (PARTITION BY uses.objectid, uses.slot ORDER BY word.id DESC) = 1
