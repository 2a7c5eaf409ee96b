SELECT objectid, parentobjid, path
FROM ${adm_hierarchy}
WHERE isactive
QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC) = 1
