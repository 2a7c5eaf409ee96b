WITH states AS (
    SELECT region, objectid, step, kind, version_id, count(*) FILTER (isactive) > 0 AS live,
        list_sort(list(DISTINCT to_json((objectguid, levelid, createdate, updatedate, isactive))))
            AS contents
    FROM ${record_versions} WHERE source_table = 'reestr_objects' GROUP BY ALL
)
SELECT region, version_id, objectid,
    CASE WHEN lag(step) OVER steps IS NULL THEN 'created'
        WHEN lag(live) OVER steps > live THEN 'retired'
        WHEN lag(live) OVER steps < live THEN 'revived'
        WHEN lag(contents) OVER steps <> contents THEN 'changed' ELSE 'unchanged' END AS change
FROM states
WINDOW steps AS (PARTITION BY region, objectid ORDER BY step)
QUALIFY kind = 'delta'
