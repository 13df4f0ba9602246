-- uses: headlines, dated_terms
WITH counts AS (SELECT year AS label, term, count(*) AS c FROM dated_terms WHERE day(day) % 5 != 0 GROUP BY ALL),
labels AS (
    SELECT year AS label, ln(count(*) / sum(count(*)) OVER ()) AS prior,
           (SELECT coalesce(sum(c), 0) FROM counts WHERE counts.label = year)
               + (SELECT count(DISTINCT term) FROM counts) AS denominator
    FROM headlines WHERE day(day) % 5 != 0 GROUP BY year
), scores AS (
    SELECT line_id, year, label,
           prior + coalesce(sum(ln((coalesce(c, 0) + 1) / denominator)) FILTER (term IS NOT NULL), 0) AS score
    FROM headlines CROSS JOIN labels
    LEFT JOIN (SELECT line_id, term FROM dated_terms SEMI JOIN counts USING (term)) USING (line_id)
    LEFT JOIN counts USING (label, term)
    WHERE day(day) % 5 = 0 GROUP BY line_id, year, label, prior
)
SELECT line_id, year, min(label) AS predicted_year, max(score) AS score
FROM (FROM scores QUALIFY score >= max(score) OVER (PARTITION BY line_id) - 1e-9) GROUP BY line_id, year
