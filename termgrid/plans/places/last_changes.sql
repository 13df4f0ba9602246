-- Per id, the last change that counts.
-- uses: place_lines
SELECT change_id, change_kind, rec_id, x, y, terms
FROM geo_b_changes JOIN place_lines ON side = 'C' AND line_id = change_id
WHERE fault IS NULL AND change_kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY changed_at DESC, change_id DESC) = 1
