-- uses: places
WITH postings AS (SELECT side, line_id, x, y, len(terms) AS size, unnest(terms) AS term FROM places)
SELECT a.line_id AS left_line_id, b.line_id AS right_line_id, count(*) AS shared_terms,
       shared_terms / (min(a.size + b.size) - shared_terms) AS similarity,
       min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS distance
FROM postings a JOIN postings b USING (term) WHERE a.side = 'A' AND b.side = 'B'
GROUP BY a.line_id, b.line_id HAVING similarity >= 0.8
