-- uses: places, near_pairs
WITH RECURSIVE neighbours AS (
    SELECT left_line_id AS a, right_line_id AS b, distance
    FROM near_pairs WHERE left_side = 'B' AND right_side = 'B' AND distance <= 100
), core AS (SELECT a AS id FROM neighbours GROUP BY a HAVING count(*) >= 5),
to_core AS (SELECT * FROM neighbours WHERE b IN (FROM core)),
reach(origin, id) AS (SELECT id, id FROM core UNION SELECT origin, b FROM reach JOIN to_core ON a = id AND origin < b),
nearest AS (
    SELECT a AS line_id, first(cluster_id ORDER BY distance, b) AS cluster_id
    FROM to_core JOIN (SELECT id, min(origin) AS cluster_id FROM reach GROUP BY id) ON id = b GROUP BY a
)
SELECT line_id, CASE WHEN line_id IN (FROM core) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS role,
       cluster_id
FROM places LEFT JOIN nearest USING (line_id) WHERE side = 'B'
