WITH names AS (
    SELECT parentobjid, levelid, trim(lower(title), ' ') AS name, min(objectid) AS objectid
    FROM ${detailed_nodes}
    WHERE source_table = 'addr_obj' AND parentobjid > 0 AND length(name) >= 5
    GROUP BY ALL
),
shortened AS (
    SELECT *, list_transform(range(length(name)), lambda i: name[:i] || name[i + 2:]) AS cuts
    FROM names
)
SELECT parentobjid, levelid, a.name AS name_a, b.name AS name_b,
    a.objectid AS objectid_a, b.objectid AS objectid_b
FROM shortened a JOIN shortened b USING (parentobjid, levelid)
WHERE a.name < b.name AND (
    list_contains(a.cuts, b.name) OR list_contains(b.cuts, a.name)
    OR list_bool_or(list_transform(a.cuts, lambda cut, i: cut = b.cuts[i])))
