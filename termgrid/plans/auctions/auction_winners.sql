-- uses: usable_bids
SELECT aucid, w.bidder AS winner, w.bid::DOUBLE AS winning_bid, w.bidtime::DOUBLE AS winning_time,
       max(o.bid::DOUBLE) FILTER (o.bidder != w.bidder) AS runner_up_bid, count(DISTINCT o.bidder) AS bidder_count
FROM usable_bids w JOIN usable_bids o USING (aucid) WHERE w.standing = 1 GROUP BY ALL
