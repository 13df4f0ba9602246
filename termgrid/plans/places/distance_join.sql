-- uses: near_pairs
SELECT left_line_id, right_line_id, distance, similarity
FROM near_pairs WHERE left_side = 'A' AND right_side = 'B' AND distance <= 100
