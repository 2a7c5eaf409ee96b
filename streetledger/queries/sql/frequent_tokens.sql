SELECT DISTINCT token, n_objects, (SELECT count(vector) FROM ${search_vectors}) AS n_vectors
FROM ${search_index}
WHERE n_objects * 100 >= (SELECT count(vector) FROM ${search_vectors})
