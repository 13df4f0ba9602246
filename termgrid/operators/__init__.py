"""Reusable DataFrame transformations, independent of specific tables and storage paths."""
