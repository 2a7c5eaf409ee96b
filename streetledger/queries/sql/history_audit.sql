WITH records AS (SELECT DISTINCT * FROM addr_obj),
tested AS (
    SELECT own.id, own.objectid, unnest([
        if(own.previd <> 0 AND earlier.id IS NULL, 'dangling_prev', NULL),
        if(own.nextid <> 0 AND later.id IS NULL, 'dangling_next', NULL),
        if(later.objectid = own.objectid AND later.startdate > own.enddate, 'gap', NULL),
        if(later.objectid = own.objectid AND later.startdate < own.enddate, 'overlap', NULL),
        if(own.enddate < own.startdate, 'reversed', NULL),
        if(later.objectid = own.objectid AND own.isactive AND later.id <> own.id,
            'active_but_followed', NULL)]) AS problem
    FROM records own
    LEFT JOIN records earlier ON earlier.id = nullif(own.previd, 0)
    LEFT JOIN records later ON later.id = nullif(own.nextid, 0)
)
SELECT id, problem, objectid FROM tested WHERE problem IS NOT NULL
