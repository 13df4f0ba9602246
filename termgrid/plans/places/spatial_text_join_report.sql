-- uses: matches
SELECT substr(left_id, 2)::BIGINT AS left_number, substr(right_id, 2)::BIGINT AS right_number, distance, similarity
FROM matches QUALIFY row_number() OVER (PARTITION BY left_number, right_number ORDER BY distance, similarity DESC) = 1
