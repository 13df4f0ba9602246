-- The pairs of an A and a B record that are close and similar.
-- uses: near_pairs
SELECT left_line_id, right_line_id, left_id, right_id, distance, similarity
FROM near_pairs WHERE left_side = 'A' AND right_side = 'B' AND distance <= 100 AND shared > 0 AND similarity >= 0.5
