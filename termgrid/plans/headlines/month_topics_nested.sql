-- uses: dated_terms
SELECT month_start, count(*) AS topic_total,
       array_to_string(list(term ORDER BY n DESC, term)[:10], ' ') AS terms,
       array_to_string(list(n ORDER BY n DESC, term)[:10], ' ') AS term_counts
FROM (SELECT date_trunc('month', day)::DATE AS month_start, term, count(*) AS n
      FROM dated_terms WHERE term_rank BETWEEN 21 AND 520 GROUP BY ALL)
GROUP BY month_start
