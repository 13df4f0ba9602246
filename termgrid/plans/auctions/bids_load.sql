-- uses: logged_bids
SELECT line_id, aucid, bid, bidtime, bidder, bidderrate, openbid, price, itemtype, dtl FROM logged_bids
