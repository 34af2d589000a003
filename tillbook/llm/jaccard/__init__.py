"""Exact document similarity join using the Jaccard similarity of word n-grams.

``shingles`` computes shingle sets and signatures, ``neighbourhoods`` groups candidate matches,
``join`` partitions them into bounded tiles, and ``divide_skip`` searches a tile's inverted index.
"""
