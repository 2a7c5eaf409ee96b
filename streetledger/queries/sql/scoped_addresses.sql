SELECT scope.*, title AS name
FROM ${scoped_objects} scope JOIN ${detailed_nodes} USING (objectid)
WHERE source_table = 'addr_obj'
