WITH RECURSIVE reached AS (
    SELECT objectid AS seed, objectid FROM scope_catalog
    WHERE objectid IN (SELECT objectid FROM reestr_objects WHERE isactive)
    UNION
    SELECT seed, edge.objectid
    FROM reached JOIN adm_hierarchy edge ON edge.isactive AND edge.parentobjid = reached.objectid
)
SELECT * FROM reached
