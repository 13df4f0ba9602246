-- uses: prefixed_places
SELECT cell_x + dx AS cell_x, cell_y + dy AS cell_y, unnest(prefix) AS term, line_id, rec_id, dx = 0 AND dy = 0 AS is_home
FROM prefixed_places, range(-1, 2) across(dx), range(-1, 2) up(dy) WHERE side = 'B'
