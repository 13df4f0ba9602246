-- uses: logged_bids
(SELECT 'top_auctions' AS metric, aucid AS label, row_number() OVER (ORDER BY count(*) DESC, aucid) AS rank, count(*) AS total
 FROM logged_bids GROUP BY aucid QUALIFY rank <= 5)
UNION ALL SELECT 'item_types', 'all', NULL, count(DISTINCT itemtype) FROM logged_bids
UNION ALL SELECT 'bids_per_item_type', itemtype, NULL, count(*) FROM logged_bids GROUP BY itemtype
UNION ALL (SELECT 'greatest_auction_id', aucid, NULL, count(*) FROM logged_bids GROUP BY aucid ORDER BY aucid DESC LIMIT 1)
