"""Storage for sorted text reports, keyed tables and intermediate results."""
