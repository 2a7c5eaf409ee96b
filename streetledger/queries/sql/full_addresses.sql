SELECT objectid, string_agg(short_label, ', ' ORDER BY distance DESC) AS address
FROM (SELECT DISTINCT objectid FROM ${reestr_objects})
LEFT JOIN ${chain_labels} USING (objectid)
GROUP BY objectid
