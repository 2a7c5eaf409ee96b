SELECT objectid,
    max(value) FILTER (typeid = 19) AS apartmentbuilding,
    max(value) FILTER (typeid = 8) AS cadastrnum,
    max(value) FILTER (typeid = 5) AS postindex
FROM (SELECT DISTINCT objectid FROM ${houses} WHERE isactive)
LEFT JOIN ${served_params} USING (objectid)
GROUP BY objectid
