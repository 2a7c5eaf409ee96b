SELECT node.*, record.* EXCLUDE (objectid, levelid)
FROM ${active_nodes} node
LEFT JOIN ${node_records} record ON record.objectid = node.objectid
QUALIFY row_number() OVER (PARTITION BY node.objectid ORDER BY record.id DESC) = 1
