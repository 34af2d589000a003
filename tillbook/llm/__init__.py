"""Operators that transform a raw text corpus into training data for language models.

Unless documented otherwise, they take a DataFrame with an integer ``doc_id`` column and a ``text``
column. ``queries`` runs each operator against a directory of tables. Nothing else in the library
depends on this package.
"""
