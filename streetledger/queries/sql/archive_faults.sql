SELECT file_name, member, fault, region, table_name, count(*) AS n
FROM (
    SELECT file_name, member, unnest([
        if(unknown_attribute, 'unknown_attribute', NULL),
        if(missing_key, 'missing_key', NULL),
        if(bad_value, 'bad_value', NULL)]) AS fault
    FROM ${checked_records}
    UNION ALL SELECT file_name, member, 'bad_xml' FROM ${xml_members} WHERE NOT is_well_formed
)
JOIN ${select_members} USING (file_name, member)
WHERE is_kept AND fault IS NOT NULL
GROUP BY ALL
