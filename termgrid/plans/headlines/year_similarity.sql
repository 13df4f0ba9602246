-- uses: dated_terms
WITH counts AS (
    SELECT year, term, count(line_id) AS n
    FROM (SELECT DISTINCT year FROM dated_terms) CROSS JOIN (SELECT DISTINCT term FROM dated_terms)
    LEFT JOIN dated_terms USING (year, term) GROUP BY year, term
)
SELECT a.year AS year_a, b.year AS year_b, count(*) FILTER (a.n > 0 AND b.n > 0) AS shared_terms,
       shared_terms / count(*) FILTER (a.n > 0 OR b.n > 0) AS similarity,
       sum(least(a.n, b.n)) / sum(greatest(a.n, b.n)) AS weighted_similarity
FROM counts a JOIN counts b ON a.term = b.term AND a.year < b.year GROUP BY year_a, year_b
