-- uses: prefixed_places
SELECT *, row_number() OVER (ORDER BY prefix_total, side DESC) = 1 AS copied
FROM (SELECT side, count(line_id) AS record_count, coalesce(sum(len(terms)), 0)::BIGINT AS term_total,
             coalesce(sum(len(prefix)), 0)::BIGINT AS prefix_total
      FROM (VALUES ('A'), ('B')) sides(side) LEFT JOIN prefixed_places USING (side) GROUP BY side)
