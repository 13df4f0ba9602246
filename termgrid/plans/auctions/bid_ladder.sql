-- uses: usable_bids
SELECT aucid, row_number() OVER earlier AS bid_no, bidder, bidtime, bid, max(bid) OVER earlier AS prior_high,
       coalesce(bid > prior_high, true) AS new_high
FROM (SELECT DISTINCT aucid, bidder, bidtime::DOUBLE AS bidtime, bid::DOUBLE AS bid FROM usable_bids)
WINDOW earlier AS (PARTITION BY aucid ORDER BY bidtime, bid, bidder ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
