-- uses: archived_bids
SELECT aucid, count(*) AS bid_count, count(DISTINCT bidder) AS bidder_count,
       row_number() OVER (ORDER BY count(*) DESC, aucid) AS rank
FROM archived_bids WHERE aucid IS NOT NULL GROUP BY aucid
