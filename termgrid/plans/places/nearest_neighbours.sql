-- uses: places
SELECT left_line_id, generate_subscripts(nearest, 1) AS rank, unnest(nearest).id AS right_line_id,
       unnest(nearest).distance AS distance
FROM (SELECT a.line_id AS left_line_id,
             min({distance: sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)), id: b.line_id}, 3) AS nearest
      FROM places a, places b WHERE a.side = 'A' AND b.side = 'B' GROUP BY a.line_id)
