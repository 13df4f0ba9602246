-- uses: archived_bids
SELECT itemtype, row_number() OVER (PARTITION BY itemtype ORDER BY count(*) DESC, aucid) AS rank, aucid,
       count(*) AS bid_count, count(*) / sum(count(*)) OVER (PARTITION BY itemtype) AS share
FROM archived_bids WHERE aucid IS NOT NULL AND itemtype IS NOT NULL GROUP BY itemtype, aucid QUALIFY rank <= 5
