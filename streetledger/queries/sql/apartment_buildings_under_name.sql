SELECT found.*
FROM ${objects_under_name} found
JOIN houses record ON record.objectid = found.objectid
JOIN houses_params mark ON mark.objectid = found.objectid AND mark.typeid = 19
