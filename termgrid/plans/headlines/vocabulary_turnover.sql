-- uses: headlines, dated_terms
WITH lives AS (SELECT min(year) AS first_year, max(year) AS last_year FROM dated_terms GROUP BY term)
SELECT year, headline_count,
       (SELECT count(DISTINCT term) FROM dated_terms t WHERE t.year = y.year) AS vocabulary,
       (SELECT count(*) FROM lives WHERE first_year = year) AS new_terms,
       (SELECT count(*) FROM lives WHERE last_year = year) AS retired_terms,
       (SELECT count(*) FROM lives WHERE first_year <= year) AS terms_so_far
FROM (SELECT year, count(*) AS headline_count FROM headlines WHERE day IS NOT NULL GROUP BY year) y
