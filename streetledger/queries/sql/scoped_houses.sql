SELECT scope.*, title AS housenum, addnum1, addnum2,
    apartmentbuilding, cadastrnum, postindex, word.housetype
FROM ${scoped_objects} scope
JOIN ${detailed_nodes} detail ON detail.objectid = scope.objectid
LEFT JOIN ${pivot_params} param ON param.objectid = scope.objectid
LEFT JOIN (
    SELECT DISTINCT id, lower(name) AS housetype
    FROM ${type_words} WHERE source_table = 'house_types'
) word ON word.id = detail.type_id
WHERE detail.source_table = 'houses'
