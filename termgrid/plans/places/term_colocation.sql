-- uses: places, near_pairs
WITH common AS (
    SELECT *, count(*) FILTER (side = 'A') OVER (PARTITION BY term) AS left_freq
    FROM (SELECT side, line_id, unnest(terms) AS term FROM places)
    QUALIFY count(*) OVER (PARTITION BY term) * 100 >= (SELECT count(*) FROM places)
)
SELECT a.term AS left_term, b.term AS right_term, count(DISTINCT a.line_id) AS near_count, near_count / a.left_freq AS share
FROM near_pairs
JOIN common a ON a.side = left_side AND a.line_id = left_line_id
JOIN common b ON b.side = right_side AND b.line_id = right_line_id
WHERE left_side = 'A' AND right_side = 'B' AND distance <= 100 GROUP BY a.term, b.term, a.left_freq
