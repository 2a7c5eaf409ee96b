SELECT region, source_table AS table_name, sum(copies)::BIGINT AS n_before, count(*) AS n_after
FROM (SELECT *, count(*) AS copies FROM ${stored_records} GROUP BY ALL)
GROUP BY ALL
