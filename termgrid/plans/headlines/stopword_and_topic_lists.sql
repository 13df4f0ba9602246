-- uses: headline_terms
SELECT DISTINCT term, if(term_rank <= 20, 'stopword', 'topic') AS role, term_rank AS rank, doc_freq
FROM headline_terms WHERE term_rank <= 520
