SELECT objectid, generate_subscripts(tokens, 1)::INT AS pos, unnest(tokens) AS token, weight
FROM ${own_tokens}
