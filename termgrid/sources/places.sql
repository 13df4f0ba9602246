-- The valid places of both directories.
-- uses: place_lines
SELECT side, line_id, rec_id, try_cast(substr(rec_id, 2) AS BIGINT) AS id_number, x, y, terms
FROM place_lines WHERE fault IS NULL AND side != 'C'
