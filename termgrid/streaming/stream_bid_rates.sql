-- uses: logged_bids
SELECT date_trunc('hour', first_at) AS hour_start, itemtype, count(*) AS bid_count, sum(copies - 1)::BIGINT AS repeat_count
FROM (SELECT itemtype, min(logged_at) AS first_at, count(*) AS copies FROM logged_bids GROUP BY line, itemtype)
GROUP BY ALL
