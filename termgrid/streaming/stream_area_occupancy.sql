-- uses: places, geo_changes_upsert
SELECT floor(x / 5000)::BIGINT AS area_x, floor(y / 5000)::BIGINT AS area_y,
       count(*) FILTER (at_start) AS base_count, count(*) FILTER (NOT at_start) AS record_count
FROM (SELECT x, y, true AS at_start FROM places WHERE side = 'B' UNION ALL SELECT x, y, false FROM geo_changes_upsert)
GROUP BY ALL
