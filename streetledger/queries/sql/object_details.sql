SELECT objectid, levelid, id AS detail_id, title, typename, type_id FROM ${detailed_nodes}
