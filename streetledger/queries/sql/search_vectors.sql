SELECT objectid,
    coalesce(
        string_agg(token || ':' || pos || weight, ' ' ORDER BY pos),
        if(objectid IN (SELECT objectid FROM ${vector_members}), '', NULL)) AS vector
FROM (SELECT DISTINCT objectid FROM reestr_objects)
LEFT JOIN ${vector_entries} USING (objectid)
GROUP BY objectid
