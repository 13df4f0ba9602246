-- The log lines that have nine fields.
SELECT line_id, logged_at, line, f[1] AS aucid, f[2] AS bid, f[3] AS bidtime, f[4] AS bidder, f[5] AS bidderrate,
       f[6] AS openbid, f[7] AS price, f[8] AS itemtype, f[9] AS dtl,
       CASE WHEN regexp_full_match(bid, '-?[0-9]{1,9}(\.[0-9]{1,6})?') THEN try_cast(bid AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(bidtime, '-?[0-9]{1,9}(\.[0-9]{1,6})?') THEN try_cast(bidtime AS DOUBLE) END AS placed
FROM (SELECT *, string_split(line, ',') AS f FROM bid_lines) WHERE len(f) = 9
