-- uses: usable_bids
SELECT bidder, count(*) AS bid_count, count(DISTINCT aucid) AS auction_count, count(*) FILTER (standing = 1) AS win_count,
       coalesce(sum(bid) FILTER (standing = 1), 0)::DOUBLE AS won_total,
       first(itemtype ORDER BY of_type DESC, itemtype) AS favourite_type
FROM (SELECT *, count(itemtype) OVER (PARTITION BY bidder, itemtype) AS of_type FROM usable_bids) GROUP BY bidder
