-- uses: places
WITH cells AS (
    SELECT floor(x / 100)::BIGINT AS cell_x, floor(y / 100)::BIGINT AS cell_y,
           count(*) FILTER (side = 'A') AS a_count, count(*) FILTER (side = 'B') AS b_count
    FROM places GROUP BY ALL
)
SELECT c.*, sum(n.a_count)::BIGINT AS a_block, sum(n.b_count)::BIGINT AS b_block
FROM cells c JOIN cells n ON n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1 AND abs(n.cell_y - c.cell_y) <= 1
GROUP BY ALL
