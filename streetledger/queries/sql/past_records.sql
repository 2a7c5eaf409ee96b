SELECT * REPLACE (
    source_table = 'reestr_objects'
        OR (startdate <= DATE '2020-01-01' AND enddate > DATE '2020-01-01') AS isactive)
FROM ${stored_records}
