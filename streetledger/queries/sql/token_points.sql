SELECT token, objectid,
    CASE weight WHEN 'A' THEN 10 WHEN 'B' THEN 4 WHEN 'C' THEN 2 ELSE 1 END AS points
FROM ${search_index}
