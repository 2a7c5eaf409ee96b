SELECT objectid, objectguid, levelid, createdate, updatedate, isactive, region,
    version_id AS from_version
FROM (
    SELECT *, 0 AS step FROM reestr_objects
    UNION ALL BY NAME
    SELECT * FROM ${applied_records}
    WHERE source_table = 'reestr_objects' AND step = 1 AND kind = 'delta'
)
QUALIFY step = max(step) OVER (PARTITION BY region, objectid)
