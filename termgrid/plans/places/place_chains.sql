-- uses: places
SELECT array_to_string(terms, ' ') AS terms,
       count(DISTINCT (floor(x / 5000)::BIGINT, floor(y / 5000)::BIGINT)) AS area_count,
       count(*) FILTER (side = 'A') AS a_count, count(*) FILTER (side = 'B') AS b_count
FROM places WHERE len(places.terms) > 0 GROUP BY places.terms HAVING area_count >= 3
