-- uses: headlines, similar_headlines_nearby
WITH RECURSIVE links AS (
    SELECT left_line_id AS a, right_line_id AS b FROM similar_headlines_nearby
    UNION ALL SELECT right_line_id, left_line_id FROM similar_headlines_nearby
), reach(line_id, other) AS (
    SELECT a, a FROM links UNION SELECT line_id, b FROM reach JOIN links ON a = other
)
SELECT thread_id, count(*) AS headline_count, min(day) AS first_day, max(day) AS last_day,
       len(list_distinct(flatten(list(terms)))) AS term_count
FROM (SELECT line_id, min(other) AS thread_id FROM reach GROUP BY line_id) JOIN headlines USING (line_id)
GROUP BY thread_id
