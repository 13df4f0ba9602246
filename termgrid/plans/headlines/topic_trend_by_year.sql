-- uses: headlines, dated_terms
WITH years AS (SELECT year, count(*) AS total FROM headlines WHERE day IS NOT NULL GROUP BY year),
topics AS (SELECT DISTINCT term FROM dated_terms WHERE term_rank BETWEEN 21 AND 520),
series AS (
    SELECT term, year, count(line_id) AS term_count, term_count / total AS share
    FROM topics CROSS JOIN years LEFT JOIN dated_terms USING (term, year) GROUP BY term, year, total
)
SELECT s.*, s.share / nullif(p.share, 0) AS growth
FROM series s LEFT JOIN series p ON p.term = s.term AND try_cast(p.year AS INT) = try_cast(s.year AS INT) - 1
