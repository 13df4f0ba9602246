-- DuckDB counts edits of bytes, so the characters of each pair are first renamed to single bytes.
-- uses: headline_terms, term_doc_frequency
WITH RECURSIVE pairs AS (
    SELECT rare.term, common.term AS correction, common.doc_freq,
           array_to_string(list_distinct(string_split(rare.term || common.term, '')), '') AS letters,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes
    FROM term_doc_frequency rare, term_doc_frequency common
    WHERE common.doc_freq >= 10 * rare.doc_freq AND abs(length(rare.term) - length(common.term)) <= 2
), corrections AS MATERIALIZED (
    SELECT term, correction,
           levenshtein(translate(term, letters, bytes), translate(correction, letters, bytes)) AS edits
    FROM pairs
    WHERE edits <= (length(term) >= 4)::INT + (length(term) >= 8)::INT
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY edits, doc_freq DESC, correction) = 1
), chains AS (
    SELECT term, term AS clean_term FROM term_doc_frequency
    UNION ALL
    SELECT chains.term, correction FROM chains JOIN corrections ON corrections.term = clean_term
), cleaned AS (
    SELECT * FROM chains WHERE clean_term NOT IN (SELECT term FROM corrections)
), totals AS (
    SELECT clean_term, count(DISTINCT line_id) AS clean_doc_freq FROM headline_terms JOIN cleaned USING (term) GROUP BY 1
)
SELECT term, doc_freq, correction, edits, clean_term, clean_doc_freq
FROM term_doc_frequency LEFT JOIN corrections USING (term) JOIN cleaned USING (term) JOIN totals USING (clean_term)
