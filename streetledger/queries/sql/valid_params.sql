SELECT DISTINCT param.id, objectid, typeid, word.name AS param_name, value, enddate
FROM houses_params param
LEFT JOIN type_words word ON word.source_table = 'param_types' AND word.id = param.typeid
WHERE enddate > DATE '2025-04-01'
