-- uses: headline_terms
SELECT DISTINCT term, doc_freq FROM headline_terms
