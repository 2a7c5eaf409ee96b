SELECT id, objectid, housetype, housenum, addtype1, addnum1, addtype2, addnum2,
    startdate, enddate, isactual, isactive, region, version_id AS from_version
FROM (
    SELECT *, 0 AS step FROM houses
    UNION ALL BY NAME
    SELECT * FROM ${applied_records}
    WHERE source_table = 'houses'
        AND region IN (SELECT region FROM sync_state WHERE version_sync IS NOT NULL)
)
QUALIFY step = max(step) OVER (PARTITION BY region, id)
