WITH RECURSIVE points AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
components AS (
    SELECT vec_id, generate_subscripts(point, 1) AS nth, unnest(point) AS x FROM points
),
seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster FROM points
),
centroids AS (
    SELECT 0 AS updates, cluster, nth, x AS centre FROM seeds JOIN components USING (vec_id) WHERE cluster < 8
    UNION ALL (
        WITH nearest AS (
            SELECT vec_id, cluster
            FROM components JOIN centroids USING (nth)
            GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - centre) * (x - centre)), cluster) = 1
        ),
        sums AS (
            SELECT cluster, nth, sum(x) AS total, count(*) AS size
            FROM nearest JOIN components USING (vec_id)
            GROUP BY cluster, nth
        )
        SELECT updates + 1, cluster, nth, coalesce(((total - (total % size + size) % size) // size)::BIGINT, centre)
        FROM centroids LEFT JOIN sums USING (cluster, nth)
        WHERE updates < 10
    )
),
assigned AS (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance,
           sha256(string_agg(centre, ',' ORDER BY nth)) AS centroid_sha256
    FROM components JOIN centroids USING (nth)
    WHERE updates = 10
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       centroid_sha256
FROM assigned
