-- uses: place_lines, places
SELECT side, line_id, 'repeated_id' AS reason, min(line_id) OVER (PARTITION BY side, rec_id) AS first_line_id
FROM places QUALIFY line_id > first_line_id
UNION ALL
SELECT side, line_id, fault, NULL FROM place_lines WHERE side != 'C' AND fault IS NOT NULL
