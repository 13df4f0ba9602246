-- uses: headlines, headline_terms
SELECT line_id, year, coalesce(string_agg(term, ' ' ORDER BY term) FILTER (term_rank > 20), '') AS terms,
       count(*) FILTER (term_rank > 20) AS kept_count, count(*) FILTER (term_rank <= 20) AS removed_count
FROM headlines LEFT JOIN headline_terms USING (line_id, year) GROUP BY line_id, year
