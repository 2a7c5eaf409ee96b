SELECT objectid, typeid, id, value
FROM ${houses_params}
WHERE enddate > DATE '2025-04-01'
QUALIFY row_number() OVER (PARTITION BY objectid, typeid ORDER BY enddate DESC, id DESC) = 1
