-- uses: place_lines, places
WITH changes AS (
    SELECT DISTINCT change_id, changed_at, change_kind, rec_id, x, y, terms
    FROM geo_b_changes JOIN place_lines ON side = 'C' AND line_id = change_id
    WHERE fault IS NULL AND change_kind IN ('upsert', 'delete')
), versions AS (
    SELECT 'base' AS origin, line_id AS source_id, rec_id, x, y, terms, NULL AS valid_from FROM places WHERE side = 'B'
    UNION ALL
    SELECT 'change', change_id, rec_id, x, y, terms, changed_at FROM changes WHERE change_kind = 'upsert'
)
SELECT origin, source_id, v.rec_id, v.x, v.y, array_to_string(v.terms, ' ') AS terms, valid_from,
       c.changed_at AS valid_to, c.change_kind AS ended_by
FROM versions v LEFT JOIN changes c
    ON c.rec_id = v.rec_id AND (origin = 'base' OR (c.changed_at, c.change_id) > (valid_from, source_id))
QUALIFY row_number() OVER (PARTITION BY origin, source_id ORDER BY c.changed_at, c.change_id) = 1
