SELECT 'gar_reestr_objects' AS serving_table, objectid, parentobjectid_adm, full_address,
    NULL::VARCHAR AS title
FROM ${scoped_objects}
UNION ALL
SELECT object_table, objectid, parentobjectid_adm, full_address, name FROM ${scoped_addresses}
UNION ALL
SELECT object_table, objectid, parentobjectid_adm, full_address, housenum FROM ${scoped_houses}
UNION ALL
SELECT object_table, objectid, parentobjectid_adm, full_address, number FROM ${scoped_units}
