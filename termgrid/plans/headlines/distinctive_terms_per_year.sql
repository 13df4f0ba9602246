-- uses: headlines, dated_terms
WITH counts AS (
    SELECT year, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS year_count
    FROM dated_terms GROUP BY year, term
), scored AS (
    SELECT *, term_count * ln((SELECT count(DISTINCT year) FROM headlines WHERE day IS NOT NULL) / year_count) AS score
    FROM counts
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY round(score, 6) DESC, term) AS rank,
       term, term_count, year_count, score
FROM scored QUALIFY rank <= 10
