SELECT file_name, version_id, kind, region, table_name AS source_table,
    try_cast(if(table_name = 'reestr_objects', objectid, id) AS BIGINT) AS record_key,
    try_cast(COLUMNS(['id', 'objectid', 'levelid', 'parentobjid', 'changeid', 'level', 'opertypeid',
        'previd', 'nextid', 'housetype', 'addtype1', 'addtype2', 'aparttype', 'roomtype', 'typeid'])
        AS BIGINT),
    try_cast(COLUMNS('date$') AS DATE), try_cast(COLUMNS('^isa') AS BOOLEAN),
    lower(objectguid) AS objectguid,
    path, name, typename, housenum, addnum1, addnum2, number, value, shortname, description
FROM (
    SELECT *, unnest(from_json(to_json(texts), '{
        "id": "text", "objectid": "text", "objectguid": "text", "levelid": "text",
        "parentobjid": "text", "path": "text", "changeid": "text", "name": "text",
        "typename": "text", "level": "text", "opertypeid": "text", "previd": "text",
        "nextid": "text", "housetype": "text", "housenum": "text", "addtype1": "text",
        "addnum1": "text", "addtype2": "text", "addnum2": "text", "aparttype": "text",
        "roomtype": "text", "number": "text", "typeid": "text", "value": "text",
        "shortname": "text", "description": "text", "createdate": "text", "updatedate": "text",
        "startdate": "text", "enddate": "text", "isactual": "text", "isactive": "text"}'))
    FROM ${checked_records}
    WHERE NOT (unknown_attribute OR missing_key OR bad_value)
)
