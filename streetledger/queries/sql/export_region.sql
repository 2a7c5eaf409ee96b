SELECT member, record_no,
    '<' || element || string_agg(
        ' ' || attribute || '="' || coalesce(value.replace('&', '&amp;').replace('<', '&lt;')
            .replace('>', '&gt;').replace('"', '&quot;').replace(chr(10), '&#10;')
            .replace(chr(13), '&#13;'), '') || '"',
        '' ORDER BY place) || ' />' AS line
FROM ${xml_attributes}
JOIN ${xml_members} USING (file_name, member)
SEMI JOIN ${newest_full} USING (file_name)
WHERE region = 2
GROUP BY member, record_no, element
