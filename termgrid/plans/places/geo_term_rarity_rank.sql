-- uses: places
SELECT term, count(*) AS doc_freq, row_number() OVER (ORDER BY count(*), term) - 1 AS term_rank
FROM (SELECT unnest(terms) AS term FROM places) GROUP BY term
