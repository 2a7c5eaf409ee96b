SELECT DISTINCT lookup_id, asked.objectid, asked.address_format, abbr,
    CASE abbr WHEN true THEN short_address WHEN false THEN full_address ELSE bare_address END
        AS address,
    CASE WHEN coalesce(asked.address_format, 0) NOT BETWEEN 1 AND 9 THEN 'bad_format'
        WHEN form.objectid IS NULL THEN 'not_found'
        WHEN address IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM lookups asked
LEFT JOIN ${all_address_forms} form
    ON form.objectid = asked.objectid AND form.address_format = asked.address_format
WHERE kind = 'address'
