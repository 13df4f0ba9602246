-- uses: places
SELECT side, line_id, rec_id, left(rec_id, 1) AS tag, id_number, x, y, array_to_string(terms, ' ') AS terms FROM places
