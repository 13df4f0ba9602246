-- uses: near_pairs
SELECT max_distance::BIGINT AS max_distance, pct::BIGINT AS min_similarity_pct, count(left_line_id) AS pair_count,
       count(DISTINCT left_line_id) AS a_matched, count(DISTINCT right_line_id) AS b_matched
FROM unnest([25, 50, 100, 200]) d(max_distance) CROSS JOIN unnest([30, 50, 70, 90]) s(pct)
LEFT JOIN (FROM near_pairs WHERE left_side = 'A' AND right_side = 'B' AND shared > 0)
    ON distance <= max_distance AND similarity >= pct / 100
GROUP BY ALL
