SELECT region, objectid, min(version_id) AS first_version, max(version_id) AS last_version,
    count(DISTINCT version_id) AS n_releases,
    count(*) FILTER (is_newest AND isactive) > 0 AS is_active,
    max(updatedate) FILTER (is_newest) AS updatedate
FROM (
    SELECT *, version_id = max(version_id) OVER (PARTITION BY region, objectid) AS is_newest
    FROM ${sound_records} WHERE source_table = 'reestr_objects' AND kind = 'delta'
)
GROUP BY region, objectid
