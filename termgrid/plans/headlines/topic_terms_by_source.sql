WITH postings AS (
    SELECT source, unnest(list_distinct(regexp_extract_all(lower(text), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))) AS term
    FROM documents
), topics AS (SELECT term FROM postings GROUP BY term ORDER BY count(*) DESC, term LIMIT 50 OFFSET 10)
SELECT source, count(*) OVER (PARTITION BY source) AS topic_total,
       row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, term) AS rank, term, count(*) AS term_count
FROM postings JOIN topics USING (term) GROUP BY source, term QUALIFY rank <= 5
