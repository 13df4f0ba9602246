-- uses: headline_terms
SELECT a.term AS topic, row_number() OVER (PARTITION BY a.term ORDER BY count(*) DESC, b.term) AS rank,
       b.term AS companion, count(*) AS together, together / (a.doc_freq + b.doc_freq - together) AS similarity
FROM headline_terms a JOIN headline_terms b ON a.line_id = b.line_id AND a.term != b.term
WHERE a.term_rank BETWEEN 21 AND 520 AND b.term_rank > 20
GROUP BY a.term, b.term, a.doc_freq, b.doc_freq QUALIFY rank <= 10
