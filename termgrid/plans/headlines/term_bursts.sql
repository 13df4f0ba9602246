-- uses: headlines, dated_terms
WITH months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS size, sum(count(*)) OVER () AS total
    FROM headlines WHERE day IS NOT NULL GROUP BY month_start
), counts AS (
    SELECT date_trunc('month', day)::DATE AS month_start, term, doc_freq, count(*) AS term_count
    FROM dated_terms GROUP BY ALL
)
SELECT month_start, term, term_count, doc_freq * size / total AS expected, term_count / expected AS lift
FROM counts JOIN months USING (month_start)
WHERE term_count >= 5 AND term_count * total >= 10 * doc_freq * size
