"""Jobs over the archive of auction bids and the raw bid log."""
