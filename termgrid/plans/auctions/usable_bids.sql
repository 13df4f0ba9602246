-- The archived bids that can win, each with its standing in its auction.
-- uses: archived_bids
SELECT *, row_number() OVER (PARTITION BY aucid ORDER BY bid DESC, bidtime, bidder) AS standing
FROM archived_bids WHERE aucid IS NOT NULL AND bidder IS NOT NULL AND bidtime IS NOT NULL AND bid > 0
