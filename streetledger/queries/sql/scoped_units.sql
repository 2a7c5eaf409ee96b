SELECT scope.*, title AS number
FROM ${scoped_objects} scope JOIN ${detailed_nodes} USING (objectid)
WHERE source_table IN ('steads', 'apartments', 'rooms', 'carplaces')
