SELECT file_name, region, count(*) AS n_members, count(*) FILTER (NOT is_kept) AS n_skipped,
    count(*) FILTER (NOT is_well_formed) AS n_malformed,
    count(*) FILTER (is_well_formed AND n IS NULL) AS n_empty,
    coalesce(sum(n), 0)::BIGINT AS n_records, sum(strlen(body))::BIGINT AS n_bytes
FROM ${xml_members}
SEMI JOIN ${select_members} USING (file_name, member)
LEFT JOIN (SELECT file_name, member, max(record_no) AS n FROM ${scan_records} GROUP BY ALL)
    USING (file_name, member)
GROUP BY ALL
