-- uses: near_pairs, geo_changes_upsert
SELECT left_id, right_id, CASE WHEN was IS NULL THEN 'added' WHEN becomes IS NULL THEN 'removed' ELSE 'kept' END AS state,
       was AS old_similarity, becomes AS new_similarity
FROM (SELECT left_id, right_id, max(similarity) FILTER (right_side = 'B') AS was,
             max(similarity) FILTER (origin IS NOT NULL) AS becomes
      FROM near_pairs LEFT JOIN geo_changes_upsert ON source_id = right_line_id AND if(origin = 'base', 'B', 'C') = right_side
      WHERE left_side = 'A' AND distance <= 100 AND shared > 0 AND similarity >= 0.5 GROUP BY ALL)
WHERE coalesce(was, becomes) IS NOT NULL
