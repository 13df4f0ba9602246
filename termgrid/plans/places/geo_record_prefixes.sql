-- uses: prefixed_places
SELECT side, line_id, array_to_string(ordered, ' ') AS ordered_terms, array_to_string(prefix, ' ') AS prefix,
       len(prefix) AS prefix_len
FROM prefixed_places
