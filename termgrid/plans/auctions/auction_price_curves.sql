-- uses: archived_bids
SELECT itemtype, tenth, count(*) AS auction_count, count(*) FILTER (reached > 0) AS started_count, avg(reached) AS mean_level
FROM (SELECT itemtype, tenth, coalesce(max(bid) FILTER (10 * bidtime <= tenth * dtl) / max(bid), 0) AS reached
      FROM archived_bids, range(1, 11) tenths(tenth)
      WHERE aucid IS NOT NULL AND itemtype IS NOT NULL AND bid > 0 AND dtl > 0 AND bidtime BETWEEN 0 AND dtl
      GROUP BY aucid, itemtype, tenth)
GROUP BY ALL
