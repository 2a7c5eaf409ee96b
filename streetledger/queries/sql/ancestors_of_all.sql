WITH RECURSIVE reached AS (
    SELECT objectid AS seed, objectid FROM reestr_objects WHERE isactive
    UNION
    SELECT seed, edge.parentobjid
    FROM reached JOIN adm_hierarchy edge ON edge.isactive AND edge.objectid = reached.objectid
    WHERE edge.parentobjid > 0
)
SELECT * FROM reached
