SELECT file_name, id, objectid, objectguid, changeid, name, typename, level, opertypeid,
    previd, nextid, updatedate, startdate, enddate, isactual, isactive, region
FROM ${sound_records}
WHERE source_table = 'addr_obj'
