"""Streaming reports that update incrementally as rows arrive.

Late data updates its original period regardless of age, so no stream uses a watermark. Aggregates
by calendar period are kept in Spark's state store. State that grows with orders or customers is
kept in partitioned tables instead, and each micro-batch rewrites only the affected partitions.
"""
