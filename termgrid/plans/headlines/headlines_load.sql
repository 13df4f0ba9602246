-- uses: headlines
SELECT line_id, if(terms IS NULL, 'rejected', 'ok') AS status, year, day,
       array_to_string(terms, ' ') AS terms, len(terms) AS term_count
FROM headline_lines LEFT JOIN headlines USING (line_id)
