-- uses: archived_bids
SELECT coalesce(itemtype, '') AS itemtype, count(*) AS bid_count, count(DISTINCT aucid) AS auction_count,
       count(DISTINCT bidder) AS bidder_count
FROM archived_bids GROUP BY ALL
