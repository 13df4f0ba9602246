-- uses: matches
WITH RECURSIVE links(side, line_id, other_side, other_id) AS (
    SELECT 'A', left_line_id, 'B', right_line_id FROM matches
    UNION ALL SELECT 'B', right_line_id, 'A', left_line_id FROM matches
), reach(origin, side, line_id) AS (
    SELECT left_line_id, 'A', left_line_id FROM matches
    UNION SELECT origin, other_side, other_id FROM reach JOIN links USING (side, line_id)
)
SELECT *, count(*) FILTER (side = 'A') OVER (PARTITION BY group_id) AS a_count,
       count(*) FILTER (side = 'B') OVER (PARTITION BY group_id) AS b_count
FROM (SELECT side, line_id, min(origin) AS group_id FROM reach GROUP BY ALL)
