WITH RECURSIVE taken AS (
    SELECT edge.objectid
    FROM addr_obj town JOIN adm_hierarchy edge ON edge.isactive AND edge.parentobjid = town.objectid
    WHERE town.name = 'Велтармск'
    UNION
    SELECT edge.objectid FROM taken JOIN adm_hierarchy edge ON edge.parentobjid = taken.objectid
)
SELECT objectid, address FROM taken LEFT JOIN ${full_addresses} USING (objectid)
