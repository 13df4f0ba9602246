-- uses: archived_bids
WITH filled AS (SELECT coalesce(COLUMNS(*), '') FROM bids),
mixed AS (SELECT aucid FROM archived_bids GROUP BY aucid HAVING count(DISTINCT itemtype) > 1),
checks AS (
    SELECT aucid, unnest(map_entries(MAP {
        'missing_aucid': aucid IS NULL, 'missing_bidder': bidder IS NULL, 'missing_itemtype': itemtype IS NULL,
        'bad_bid': (bid > 0) IS NOT TRUE, 'bad_time': (bidtime BETWEEN 0 AND dtl) IS NOT TRUE,
        'below_opening': bid < openbid, 'above_closing': bid > price, 'mixed_itemtype': aucid IN (FROM mixed)
    }), recursive := true) FROM archived_bids
    UNION ALL SELECT nullif(aucid, ''), 'repeated_row', true FROM (FROM filled EXCEPT ALL SELECT DISTINCT * FROM filled)
)
SELECT rule, count(key) AS row_count, count(DISTINCT aucid) AS auction_count
FROM unnest(['missing_aucid', 'missing_bidder', 'missing_itemtype', 'bad_bid', 'bad_time', 'below_opening',
             'above_closing', 'mixed_itemtype', 'repeated_row']) rules(rule)
LEFT JOIN (FROM checks WHERE value) ON key = rule GROUP BY rule
