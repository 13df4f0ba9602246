-- uses: headlines, headline_terms
SELECT line_id, year, coalesce(string_agg(term, ' ' ORDER BY term_rank), '') AS topics, count(term) AS topic_count
FROM headlines LEFT JOIN (FROM headline_terms WHERE term_rank BETWEEN 21 AND 520) USING (line_id, year)
GROUP BY line_id, year
