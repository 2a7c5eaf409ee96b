-- The stored rows that no full load discards, as step 0, and the records of all applied steps.
SELECT *, 0 AS step FROM ${stored_records}
WHERE region = 0 OR region NOT IN (SELECT region FROM ${sync_plan} WHERE kind = 'full')
UNION ALL BY NAME
SELECT * FROM ${applied_records}
