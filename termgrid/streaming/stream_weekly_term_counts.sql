-- uses: dated_terms
SELECT date_trunc('week', day)::DATE AS week_start, term,
       count(*) FILTER (received_at::DATE - day <= 7) AS on_time_count,
       count(*) FILTER (received_at::DATE - day > 7) AS late_count
FROM dated_terms GROUP BY ALL
