SELECT objectid,
    format('unknown levelid: {} for objectid: {}', coalesce(levelid::VARCHAR, 'null'), objectid)
        AS label
FROM ${active_nodes} ANTI JOIN ${level_tables} USING (levelid)
