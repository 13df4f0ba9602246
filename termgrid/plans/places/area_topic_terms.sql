-- uses: places
WITH postings AS (
    SELECT floor(x / 5000)::BIGINT AS area_x, floor(y / 5000)::BIGINT AS area_y, unnest(terms) AS term FROM places
), topics AS (SELECT term FROM postings GROUP BY term ORDER BY count(*) DESC, term LIMIT 500 OFFSET 20)
SELECT area_x, area_y, count(*) OVER (PARTITION BY area_x, area_y) AS topic_total,
       row_number() OVER (PARTITION BY area_x, area_y ORDER BY count(*) DESC, term) AS rank, term, count(*) AS term_count
FROM postings JOIN topics USING (term) GROUP BY area_x, area_y, term QUALIFY rank <= 5
