SELECT region, step, kind, version_id, file_name
FROM ${due_archives} due
WHERE NOT EXISTS (
    FROM ${due_archives} WHERE region = due.region AND step <= due.step AND reason IS NOT NULL)
