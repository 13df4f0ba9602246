WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY bidder) AS size
    FROM (SELECT DISTINCT bidder, aucid FROM bids WHERE bidder != '' AND aucid != '') QUALIFY size >= 3
)
SELECT a.bidder AS bidder_a, b.bidder AS bidder_b, count(*) AS shared_auctions,
       shared_auctions / (a.size + b.size - shared_auctions) AS similarity
FROM links a JOIN links b ON a.aucid = b.aucid AND a.bidder < b.bidder
GROUP BY a.bidder, b.bidder, a.size, b.size HAVING shared_auctions >= 3 AND similarity >= 0.5
