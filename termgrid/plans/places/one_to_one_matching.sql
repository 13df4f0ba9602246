-- uses: matches
-- Each step keeps the matches that come first for both their records, and drops those they block.
WITH RECURSIVE steps(left_line_id, right_line_id, turn, kept) AS (
    SELECT left_line_id, right_line_id,
           row_number() OVER (ORDER BY similarity DESC, distance, left_line_id, right_line_id), false
    FROM matches
    UNION ALL
    SELECT left_line_id, right_line_id, turn,
           turn = least(min(turn) OVER (PARTITION BY left_line_id), min(turn) OVER (PARTITION BY right_line_id))
    FROM (FROM steps QUALIFY NOT (bool_or(kept) OVER (PARTITION BY left_line_id)
                                  OR bool_or(kept) OVER (PARTITION BY right_line_id)))
)
SELECT left_line_id, right_line_id, distance, similarity
FROM steps JOIN matches USING (left_line_id, right_line_id) WHERE kept
