-- uses: dated_terms
WITH RECURSIVE weighted AS (
    SELECT month_start, line_id, list(term) AS terms, list({'term': term, 'weight': weight}) AS weights
    FROM (SELECT *, date_trunc('month', day)::DATE AS month_start,
                 if(term_rank > 20, count(*) OVER (PARTITION BY date_trunc('month', day), term), 0) AS weight
          FROM dated_terms)
    GROUP BY ALL
), picks AS (
    SELECT DISTINCT month_start, 0::BIGINT AS rank, 0::BIGINT AS line_id, 0::BIGINT AS gain, []::VARCHAR[] AS covered
    FROM weighted
    UNION ALL
    SELECT month_start, rank + 1, line_id, gain, list_concat(covered, terms)
    FROM (SELECT month_start, rank, covered, weighted.line_id, terms,
                 list_sum([own.weight FOR own IN weights IF NOT list_contains(covered, own.term)])::BIGINT AS gain
          FROM picks JOIN weighted USING (month_start) WHERE rank < 5)
    WHERE gain > 0
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY gain / len(terms) DESC, line_id) = 1
)
SELECT month_start, rank, line_id, substr(line, strpos(line, ',') + 1) AS headline, gain
FROM picks JOIN headline_lines USING (line_id) WHERE rank > 0
