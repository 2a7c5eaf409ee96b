-- Null tokens mark a node that has no vector.
SELECT objectid,
    regexp_extract_all(lower(CASE
        WHEN odd.label IS NOT NULL THEN odd.label
        WHEN id IS NULL THEN NULL
        WHEN levelid <= 9 THEN title
        ELSE concat_ws(' ', title, addnum1, addnum2) END), '[\p{L}\p{N}]+') AS tokens,
    CASE WHEN levelid IN (7, 8, 10) THEN 'A' WHEN levelid IN (11, 12) THEN 'B'
        WHEN levelid IN (5, 6, 9, 17) THEN 'C' ELSE 'D' END AS weight
FROM ${detailed_nodes} LEFT JOIN ${unknown_level_labels} odd USING (objectid)
