-- uses: headline_terms
SELECT year, count(*) OVER (PARTITION BY year) AS topic_total,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, term) AS rank, term, count(*) AS term_count
FROM headline_terms WHERE term_rank BETWEEN 2 AND 6 GROUP BY year, term QUALIFY rank <= 5
