SELECT objectid, address_format, short_address AS address FROM ${all_address_forms}
