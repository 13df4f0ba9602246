-- uses: headlines
SELECT unnest(terms) AS term, line_id, year, len(terms) AS headline_terms FROM headlines
