-- uses: matches
SELECT row_number() OVER (ORDER BY substr(left_id, 2)::BIGINT, substr(right_id, 2)::BIGINT, left_id, right_id) AS line_no,
       left_id, right_id, printf('(%s,%s):%.6f,%.6f', left_id, right_id, distance, similarity) AS line
FROM (FROM matches QUALIFY row_number() OVER (PARTITION BY left_id, right_id ORDER BY distance, similarity DESC) = 1)
