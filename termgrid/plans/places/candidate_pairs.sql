-- uses: prefixed_places, near_pairs
SELECT left_line_id, right_line_id, len(list_intersect(a.prefix, b.prefix)) AS shared_prefix_terms, distance, similarity,
       CASE WHEN distance > 100 THEN 'too_far' WHEN similarity < 0.5 THEN 'too_different' ELSE 'match' END AS outcome
FROM near_pairs
JOIN prefixed_places a ON a.side = left_side AND a.line_id = left_line_id
JOIN prefixed_places b ON b.side = right_side AND b.line_id = right_line_id
WHERE left_side = 'A' AND right_side = 'B' AND shared_prefix_terms > 0
  AND abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
