SELECT if(objectid IN (SELECT objectid FROM ${scoped_houses}), 'update', 'insert') AS change, *
FROM (SELECT * FROM ${updated:scoped_houses} EXCEPT SELECT * FROM ${scoped_houses})
UNION ALL
SELECT 'delete', * FROM ${scoped_houses} ANTI JOIN ${updated:scoped_houses} USING (objectid)
