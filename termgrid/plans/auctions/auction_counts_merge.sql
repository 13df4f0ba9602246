-- uses: archived_bids, logged_bids
SELECT aucid, count(*) AS bid_count, count(*) FILTER (logged) AS added_bids, max(amount) AS high_bid,
       CASE added_bids WHEN 0 THEN 'kept' WHEN bid_count THEN 'inserted' ELSE 'updated' END AS state
FROM (SELECT aucid, amount, true AS logged FROM logged_bids UNION ALL SELECT aucid, bid::DOUBLE, false FROM archived_bids)
WHERE aucid != '' GROUP BY aucid
