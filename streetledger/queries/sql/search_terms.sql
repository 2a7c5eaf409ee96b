SELECT lookup_id, len(list_distinct(typed)) AS n_terms, unnest(list_distinct(typed)) AS term
FROM ${typed_tokens}
