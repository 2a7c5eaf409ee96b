SELECT member.objectid, token, weight,
    (row_number() OVER (PARTITION BY member.objectid ORDER BY distance, own.pos))::INT AS pos
FROM ${vector_members} member JOIN ${object_tokens} own ON own.objectid = ancestor_id
