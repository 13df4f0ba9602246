"""Spark jobs for dated headlines, directories of tagged places and auction bid logs."""

__version__ = "0.1.0"
