"""Models that are fitted and applied with Spark."""
