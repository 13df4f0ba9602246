-- uses: bidder_overlap_pairs
WITH RECURSIVE links AS (
    SELECT bidder_a AS a, bidder_b AS b FROM bidder_overlap_pairs
    UNION ALL SELECT bidder_b, bidder_a FROM bidder_overlap_pairs
), reach(bidder, other) AS (
    SELECT a, a FROM links UNION SELECT bidder, b FROM reach JOIN links ON a = other
)
SELECT bidder, min(other) AS ring, count(*) OVER (PARTITION BY min(other)) AS ring_size FROM reach GROUP BY bidder
