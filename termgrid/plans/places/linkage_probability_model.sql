-- uses: places, near_pairs
WITH RECURSIVE candidates AS (
    SELECT left_line_id, right_line_id,
           len([bound FOR bound IN [50, 100, 150] IF distance <= bound]) AS nearness,
           len([bound FOR bound IN [0.25, 0.5, 0.75] IF similarity >= bound]) AS likeness
    FROM near_pairs
    WHERE left_side = 'A' AND right_side = 'B' AND distance <= 200
      AND left_line_id IN (SELECT line_id FROM places WHERE side = 'A' AND terms != [])
      AND right_line_id IN (SELECT line_id FROM places WHERE side = 'B' AND terms != [])
), scores AS (
    SELECT 0 AS passes, nearness, likeness, count(*) AS pairs,
           0.1::DOUBLE * (nearness + 1) / 10 * (likeness + 1) / 10 AS as_match,
           0.9::DOUBLE * (4 - nearness) / 10 * (4 - likeness) / 10 AS as_other
    FROM candidates GROUP BY nearness, likeness
    UNION ALL
    SELECT passes + 1, nearness, likeness, pairs,
           sum(alike) OVER () / sum(pairs) OVER ()
               * (sum(alike) OVER near + 1) * (sum(alike) OVER similar_terms + 1) / (sum(alike) OVER () + 4) ** 2,
           sum(unlike) OVER () / sum(pairs) OVER ()
               * (sum(unlike) OVER near + 1) * (sum(unlike) OVER similar_terms + 1) / (sum(unlike) OVER () + 4) ** 2
    FROM (SELECT *, pairs * as_match / (as_match + as_other) AS alike, pairs - alike AS unlike FROM scores)
    WHERE passes < 20
    WINDOW near AS (PARTITION BY nearness), similar_terms AS (PARTITION BY likeness)
)
SELECT left_line_id, right_line_id, nearness, likeness, as_match / (as_match + as_other) AS probability
FROM candidates JOIN scores USING (nearness, likeness)
WHERE passes = 20 AND round(probability, 9) >= 0.5
