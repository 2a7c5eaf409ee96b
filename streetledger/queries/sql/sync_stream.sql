SELECT id, objectid, objectguid, changeid, name, typename, level, opertypeid, previd, nextid,
    updatedate, startdate, enddate, isactual, isactive, region, version_sync
FROM ${updated_with_watermarks}
WHERE source_table = 'addr_obj'
