-- uses: near_pairs
SELECT left_line_id, right_line_id, distance, similarity, left_id = right_id AS same_id
FROM near_pairs
WHERE left_side = 'B' AND right_side = 'B' AND left_line_id < right_line_id
  AND distance <= 100 AND shared > 0 AND similarity >= 0.5
