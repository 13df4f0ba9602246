-- uses: logged_bids
WITH auctions AS (
    SELECT aucid, itemtype, min(logged_at) AS first_bid_at, max(logged_at) AS last_bid_at,
           list(DISTINCT bidder) AS bidders
    FROM logged_bids WHERE aucid != '' AND bidder != '' AND itemtype != '' GROUP BY ALL
)
SELECT a.aucid, a.itemtype, a.first_bid_at, a.last_bid_at, count(r.aucid) AS rival_count,
       len(a.bidders) AS bidder_count,
       coalesce(list_unique(flatten(list(list_intersect(a.bidders, r.bidders)))), 0)::BIGINT AS cross_bidders
FROM auctions a LEFT JOIN auctions r
    ON r.itemtype = a.itemtype AND r.aucid != a.aucid
       AND r.first_bid_at <= a.last_bid_at AND a.first_bid_at <= r.last_bid_at
GROUP BY a.aucid, a.itemtype, a.first_bid_at, a.last_bid_at, bidder_count
