-- uses: headlines
SELECT left_line_id, right_line_id, days_apart, shared / (sizes - shared) AS similarity
FROM (SELECT a.line_id AS left_line_id, b.line_id AS right_line_id, abs(a.day - b.day) AS days_apart,
             len(list_intersect(a.terms, b.terms)) AS shared, len(a.terms) + len(b.terms) AS sizes
      FROM headlines a JOIN headlines b ON b.day BETWEEN a.day - 3 AND a.day + 3)
WHERE left_line_id < right_line_id AND shared > 0 AND similarity >= 0.6
