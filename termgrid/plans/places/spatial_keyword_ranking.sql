-- uses: near_pairs
SELECT left_line_id, row_number() OVER (PARTITION BY left_line_id ORDER BY round(score, 9) DESC, right_line_id) AS rank,
       right_line_id, score, distance, similarity
FROM (SELECT *, 0.5 * similarity + 0.5 * (1 - distance / 200) AS score
      FROM near_pairs WHERE left_side = 'A' AND right_side = 'B' AND distance <= 200 AND shared > 0)
QUALIFY rank <= 3
