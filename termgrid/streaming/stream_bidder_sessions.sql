-- uses: logged_bids
WITH paused AS (
    SELECT *, logged_at - lag(logged_at) OVER (PARTITION BY bidder ORDER BY logged_at) > INTERVAL 30 MINUTE AS restarts
    FROM logged_bids WHERE bidder != ''
)
SELECT bidder, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS bid_count,
       count(DISTINCT nullif(aucid, '')) AS auction_count
FROM (SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY bidder ORDER BY logged_at) AS session_no FROM paused)
GROUP BY bidder, session_no
