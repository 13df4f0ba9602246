-- uses: headline_terms
SELECT year, term, count(*) FILTER (received_at < '2024-01-01') AS base_count, count(*) AS term_count,
       CASE base_count WHEN 0 THEN 'inserted' WHEN term_count THEN 'kept' ELSE 'updated' END AS state
FROM headline_terms GROUP BY year, term
