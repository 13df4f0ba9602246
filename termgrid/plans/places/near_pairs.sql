-- Every ordered pair of valid lines within a distance of 400, whatever their sides, each line with itself too.
-- uses: place_lines
SELECT a.side AS left_side, b.side AS right_side, a.line_id AS left_line_id, b.line_id AS right_line_id,
       a.rec_id AS left_id, b.rec_id AS right_id,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance,
       len(list_intersect(a.terms, b.terms)) AS shared,
       coalesce(shared / nullif(len(a.terms) + len(b.terms) - shared, 0), 1) AS similarity
FROM place_lines a JOIN place_lines b ON b.x BETWEEN a.x - 401 AND a.x + 401
WHERE a.fault IS NULL AND b.fault IS NULL AND distance <= 400
