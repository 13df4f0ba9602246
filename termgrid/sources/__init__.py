"""Readers and line parsers that convert raw text or Parquet into typed records."""
