SELECT unnest(range(1, 9)) AS levelid, 'addr_obj' AS source_table
UNION ALL VALUES (9, 'steads'), (10, 'houses'), (11, 'apartments'), (12, 'rooms'), (17, 'carplaces')
