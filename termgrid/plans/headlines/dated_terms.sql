-- One row per dated headline and term, with the term's frequency and rank among dated headlines.
-- uses: headlines
SELECT *, dense_rank() OVER (ORDER BY doc_freq DESC, term) AS term_rank
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS doc_freq
      FROM (SELECT line_id, received_at, year, day, unnest(terms) AS term FROM headlines WHERE day IS NOT NULL))
