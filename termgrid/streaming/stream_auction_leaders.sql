-- uses: logged_bids
SELECT aucid, count(*) AS bid_count, first(bidder ORDER BY amount DESC, placed, bidder) FILTER (can_lead) AS leader,
       max(amount) FILTER (can_lead) AS high_bid
FROM (SELECT *, bidder != '' AND placed IS NOT NULL AND amount > 0 AS can_lead FROM logged_bids)
WHERE aucid != '' GROUP BY aucid
