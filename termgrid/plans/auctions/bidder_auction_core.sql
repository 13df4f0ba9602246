WITH RECURSIVE peeled(bidder, aucid, strong, settled) AS (
    SELECT DISTINCT bidder, aucid, true, false FROM bids WHERE bidder != '' AND aucid != ''
    UNION ALL
    SELECT *, bool_and(stays) OVER ()
    FROM (SELECT bidder, aucid, least(count(*) OVER (PARTITION BY bidder), count(*) OVER (PARTITION BY aucid)) >= 3 AS stays
          FROM peeled WHERE strong AND NOT settled)
)
SELECT 'bidder' AS kind, bidder AS member, count(*) AS degree FROM peeled WHERE settled GROUP BY bidder
UNION ALL SELECT 'auction', aucid, count(*) FROM peeled WHERE settled GROUP BY aucid
