WITH records AS (
    SELECT file_name, member, generate_subscripts(tags, 1) AS record_no, unnest(tags) AS tag
    FROM (
        SELECT file_name, member, regexp_extract_all(body, '<\w+(\s+\w+="[^"]*")+') AS tags
        FROM ${xml_members} WHERE is_well_formed
    )
),
pairs AS (
    SELECT file_name, member, record_no, regexp_extract(tag, '\w+') AS element,
        generate_subscripts(pairs, 1) AS place, unnest(pairs) AS pair
    FROM (SELECT *, regexp_extract_all(tag, '\w+="[^"]*"') AS pairs FROM records)
)
SELECT * EXCLUDE (pair), split_part(pair, '=', 1) AS attribute,
    if(lower(attribute) = 'desc', 'description', lower(attribute)) AS column_name,
    nullif(split_part(pair, '"', 2).replace('&quot;', '"').replace('&apos;', '''')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&#10;', chr(10))
        .replace('&#13;', chr(13)).replace('&amp;', '&'), '') AS value
FROM pairs
