SELECT id, objectid, (row_number() OVER history)::INT AS record_no, name,
    lag(name) OVER history AS former_name, typename, level, previd, nextid, startdate, enddate,
    CASE WHEN isactive THEN 'active' WHEN isactual THEN 'retired' ELSE 'superseded' END AS status
FROM (SELECT DISTINCT * FROM addr_obj)
WHERE objectid IN (SELECT objectid FROM lookups UNION SELECT objectid FROM scope_catalog)
WINDOW history AS (PARTITION BY objectid ORDER BY startdate NULLS FIRST, id)
