WITH entries AS (
    SELECT generate_subscripts(list, 1) AS place, unnest(list) AS entry
    FROM (
        SELECT json_extract(if(json_valid(body), body, '[]'), '$[*]') AS list
        FROM landed_files WHERE file_name = 'manifest.json' AND member = ''
    )
)
SELECT try_cast(entry ->> 'VersionId' AS BIGINT) AS version_id,
    try_strptime(entry ->> 'Date', ['%d.%m.%Y', '%Y-%m-%d'])::DATE AS export_date,
    entry ->> 'GarXMLDeltaURL' AS delta_url, entry ->> 'GarXMLFullURL' AS full_url
FROM entries
WHERE json_type(entry, 'VersionId') IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY place) = 1
