-- uses: places, matches
WITH best AS (
    SELECT *, count(*) OVER (PARTITION BY left_line_id) AS n,
           row_number() OVER (PARTITION BY right_line_id ORDER BY similarity DESC, distance, left_line_id) = 1 AS returned
    FROM matches QUALIFY row_number() OVER (PARTITION BY left_line_id ORDER BY similarity DESC, distance, right_line_id) = 1
)
SELECT line_id AS left_line_id, coalesce(n, 0) AS match_count, right_line_id, distance, similarity,
       coalesce(returned, false) AS mutual
FROM places LEFT JOIN best ON left_line_id = line_id WHERE side = 'A'
