SELECT objectid, trim(cadastrnum, ' ') AS cadastrnum,
    count(*) OVER same AS n_buildings, min(objectid) OVER same AS first_objectid, address
FROM ${active_nodes}
JOIN ${pivot_params} param USING (objectid)
JOIN ${full_addresses} USING (objectid)
WHERE levelid = 10 AND trim(param.cadastrnum, ' ') <> ''
WINDOW same AS (PARTITION BY trim(param.cadastrnum, ' '))
QUALIFY n_buildings > 1
