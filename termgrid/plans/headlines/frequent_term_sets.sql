-- uses: headlines, headline_terms
WITH RECURSIVE kept AS (SELECT line_id, term FROM headline_terms WHERE term_rank > 20),
held(line_id, members, support) AS (
    SELECT line_id, [term], 0::BIGINT FROM kept
    UNION ALL
    SELECT * FROM (
        SELECT line_id, list_append(members, term), count(*) OVER (PARTITION BY members, term) AS n
        FROM held JOIN kept USING (line_id) WHERE term > members[-1] AND len(members) < 4
    ) WHERE n >= 5 AND n * 20000 >= (SELECT count(*) FROM headlines)
)
SELECT DISTINCT array_to_string(members, ' ') AS terms, len(members) AS set_size, support
FROM held WHERE len(members) > 1
