-- The archive with missing text as null, and numbers as exact decimals or null.
SELECT nullif(aucid, '') AS aucid, nullif(bidder, '') AS bidder, nullif(itemtype, '') AS itemtype,
       try_cast(regexp_extract(COLUMNS('^(bid|bidtime|openbid|price|dtl)$'), '^-?[0-9]{1,9}(\.[0-9]{1,6})?$')
                AS DECIMAL(15, 6)) AS "\1"
FROM bids
