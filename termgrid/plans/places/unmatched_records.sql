-- uses: places, near_pairs
SELECT side, line_id, rec_id,
       CASE WHEN len(terms) = 0 THEN 'no_terms' WHEN count(distance) = 0 THEN 'nothing_near' ELSE 'terms_differ' END AS reason
FROM places LEFT JOIN (FROM near_pairs WHERE left_side != right_side AND right_side != 'C' AND distance <= 100)
    ON left_side = side AND left_line_id = line_id
GROUP BY side, line_id, rec_id, terms HAVING count(*) FILTER (shared > 0 AND similarity >= 0.5) = 0
