-- uses: stream_topic_terms
SELECT row_number() OVER (ORDER BY year, rank) AS line_no, line
FROM (SELECT year, 0 AS rank, year || ':' || topic_total AS line FROM stream_topic_terms
      UNION SELECT year, rank, term || chr(9) || term_count FROM stream_topic_terms)
