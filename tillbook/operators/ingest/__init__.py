"""Ingestion transformations that prepare raw records, date strings and corrections for storage."""
