-- Each place with its terms in order of rarity, and its prefix for a similarity of one half.
-- uses: places, geo_term_rarity_rank
SELECT places.*, coalesce(ranked, []) AS ordered, ordered[:len(terms) - ceil(len(terms) * 0.5)::INT + 1] AS prefix,
       floor(x / 100)::BIGINT AS cell_x, floor(y / 100)::BIGINT AS cell_y
FROM places LEFT JOIN (
    SELECT side, line_id, list(term ORDER BY term_rank) AS ranked
    FROM (SELECT side, line_id, unnest(terms) AS term FROM places) JOIN geo_term_rarity_rank USING (term) GROUP BY ALL
) USING (side, line_id)
