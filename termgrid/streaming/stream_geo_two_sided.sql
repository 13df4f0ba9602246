-- uses: matches
SELECT left_id, right_id, distance, similarity
FROM matches QUALIFY row_number() OVER (PARTITION BY left_id, right_id ORDER BY distance, similarity DESC) = 1
