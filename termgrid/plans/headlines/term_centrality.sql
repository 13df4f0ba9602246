-- uses: headline_terms
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.term, b.term AS other, count(*) AS weight, sum(count(*)) OVER (PARTITION BY a.term)::BIGINT AS strength
    FROM headline_terms a JOIN headline_terms b ON a.line_id = b.line_id AND a.term != b.term
    WHERE a.term_rank > 20 AND b.term_rank > 20 GROUP BY a.term, b.term
), nodes AS MATERIALIZED (SELECT DISTINCT term, strength FROM links),
scores(step, term, score) AS (
    SELECT 0, term, 1 / (SELECT count(*) FROM nodes) FROM nodes
    UNION ALL
    SELECT step + 1, other, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * weight / strength)
    FROM scores JOIN links USING (term) WHERE step < 10 GROUP BY step, other
)
SELECT term, strength, score FROM scores JOIN nodes USING (term) WHERE step = 10
