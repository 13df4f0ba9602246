-- uses: places
WITH cells AS (
    SELECT side, line_id, floor(x / 100) AS i, floor(y / 100) AS j FROM places
), squares AS (
    SELECT side, line_id, level, dx = 0 AND dy = 0 AS is_own,
           floor((i + dx) / 2 ** level)::BIGINT AS region_x, floor((j + dy) / 2 ** level)::BIGINT AS region_y
    FROM cells, range(35) levels(level), range(-1, 2) across(dx), range(-1, 2) up(dy)
), homes AS (
    SELECT side, line_id, level, region_x, region_y
    FROM (SELECT *, count(*) OVER (PARTITION BY level, region_x, region_y) AS records FROM squares WHERE is_own)
    WHERE records <= 200 OR level = 0
    QUALIFY level = max(level) OVER (PARTITION BY side, line_id)
), margins AS (
    SELECT side, line_id, level, region_x, region_y
    FROM squares SEMI JOIN homes USING (level, region_x, region_y)
    WHERE side = 'B'
    EXCEPT SELECT * FROM homes
)
SELECT *, 'home' AS role FROM homes
UNION ALL
SELECT *, 'margin' FROM margins
