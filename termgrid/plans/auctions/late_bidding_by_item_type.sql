-- uses: archived_bids
SELECT itemtype, dtl::BIGINT AS days, count(*) AS bid_count, count(*) FILTER (minutes_left <= 60) AS last_hour_bids,
       count(*) FILTER (minutes_left <= 1) AS last_minute_bids, last_hour_bids / bid_count AS last_hour_share,
       median(minutes_left::DOUBLE) AS median_minutes_left
FROM (SELECT *, (dtl - bidtime)::DECIMAL(30, 6) * 1440 AS minutes_left FROM archived_bids)
WHERE itemtype IS NOT NULL AND dtl > 0 AND dtl = floor(dtl) AND bidtime BETWEEN 0 AND dtl GROUP BY itemtype, days
