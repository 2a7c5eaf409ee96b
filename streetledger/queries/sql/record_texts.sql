-- Stored rows, which have no file name, and sound records, each spelled out as one text.
SELECT file_name, version_id, region, source_table AS table_name, record_key,
    concat_ws('|',
        'addnum1=' || addnum1, 'addnum2=' || addnum2, 'addtype1=' || addtype1,
        'addtype2=' || addtype2, 'aparttype=' || aparttype, 'changeid=' || changeid,
        'createdate=' || createdate, 'description=' || description, 'enddate=' || enddate,
        'housenum=' || housenum, 'housetype=' || housetype, 'id=' || id, 'isactive=' || isactive,
        'isactual=' || isactual, 'level=' || level, 'levelid=' || levelid, 'name=' || name,
        'nextid=' || nextid, 'number=' || number, 'objectguid=' || objectguid,
        'objectid=' || objectid, 'opertypeid=' || opertypeid, 'parentobjid=' || parentobjid,
        'path=' || path, 'previd=' || previd, 'roomtype=' || roomtype, 'shortname=' || shortname,
        'startdate=' || startdate, 'typeid=' || typeid, 'typename=' || typename,
        'updatedate=' || updatedate, 'value=' || value) AS fields
FROM (SELECT * FROM ${stored_records} UNION ALL BY NAME SELECT * FROM ${sound_records})
WHERE source_table <> 'mun_hierarchy'
