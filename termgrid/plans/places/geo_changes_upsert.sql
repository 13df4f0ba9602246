-- uses: places, last_changes
SELECT 'base' AS origin, line_id AS source_id, rec_id, x, y, array_to_string(terms, ' ') AS terms
FROM places ANTI JOIN last_changes USING (rec_id) WHERE side = 'B'
UNION ALL
SELECT 'change', change_id, rec_id, x, y, array_to_string(terms, ' ') FROM last_changes WHERE change_kind = 'upsert'
