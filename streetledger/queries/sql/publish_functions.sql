SELECT lookup_id, kind, call.objectid,
    if(kind = 'address', answer.address, whole.address) AS address,
    tested.is_ancestor, vector,
    (SELECT count(*) FROM ${descendants_of_asked} WHERE seed = call.objectid) AS n_below,
    (SELECT count(*) FROM ${ancestors} WHERE seed = call.objectid) AS n_above
FROM (SELECT DISTINCT lookup_id, kind, objectid FROM lookups WHERE kind IN ('address', 'ancestry')) call
LEFT JOIN ${full_addresses} whole USING (objectid)
LEFT JOIN ${search_vectors} USING (objectid)
LEFT JOIN ${address_lookups} answer USING (lookup_id)
LEFT JOIN ${has_ancestor} tested USING (lookup_id)
