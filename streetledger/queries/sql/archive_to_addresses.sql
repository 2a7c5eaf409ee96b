SELECT DISTINCT objectid, region, address
FROM ${snapshot:reestr_objects} JOIN ${snapshot:full_addresses} USING (objectid)
