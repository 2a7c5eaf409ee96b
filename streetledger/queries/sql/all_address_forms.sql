-- Every node's address in each format, with short, full and no type words.
WITH formats AS (SELECT unnest(range(1, 10))::INT AS address_format),
shown AS (
    SELECT objectid, address_format, distance, short_label, full_label, bare_label
    FROM ${chain_labels}
    JOIN formats ON address_format < 9 AND (
        ancestor_level IS NULL
        OR NOT (ancestor_level BETWEEN 1 AND 12 OR ancestor_level = 17)
        OR ancestor_level BETWEEN [1, 4, 7, 1, 1, 4, 7, 9][address_format]
            AND [17, 17, 17, 6, 3, 6, 8, 17][address_format])
    UNION ALL
    SELECT objectid, 9, 0, short_label, full_label, bare_label FROM ${object_labels}
    UNION ALL
    SELECT objectid, unnest(range(1, 10))::INT, 0, NULL, NULL, NULL FROM ${active_nodes}
)
SELECT objectid, address_format,
    string_agg(short_label, ', ' ORDER BY distance DESC) AS short_address,
    string_agg(full_label, ', ' ORDER BY distance DESC) AS full_address,
    string_agg(bare_label, ', ' ORDER BY distance DESC) AS bare_address
FROM shown
GROUP BY ALL
