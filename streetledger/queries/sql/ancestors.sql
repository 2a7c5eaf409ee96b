SELECT * FROM ${ancestors_of_all} WHERE seed IN (SELECT objectid FROM lookups)
