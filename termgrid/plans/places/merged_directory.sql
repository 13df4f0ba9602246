-- uses: places, match_components
WITH members AS (
    SELECT if(group_id IS NULL, side, 'A') AS entry_side, x, y, terms,
           coalesce(group_id, min(line_id) OVER (PARTITION BY side, x, y, terms)) AS entry_id
    FROM places LEFT JOIN match_components USING (side, line_id)
), entries AS (
    SELECT entry_side, entry_id, count(*) AS record_count, avg(x) AS x, avg(y) AS y, flatten(list(terms)) AS votes
    FROM members GROUP BY entry_side, entry_id
)
SELECT entry_side AS side, entry_id AS line_id, record_count, x, y,
       (SELECT coalesce(string_agg(term, ' ' ORDER BY term), '')
        FROM (SELECT term, count(*) AS n FROM unnest(votes) v(term) GROUP BY term) WHERE 2 * n >= record_count) AS terms
FROM entries
