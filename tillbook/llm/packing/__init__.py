"""Pack documents into fixed-size training sequences, splitting only those that are too long.

``pieces`` tokenizes the documents, ``islands`` distributes the bin-packing search with Spark, and
``genetic`` implements the genetic algorithm that runs on each island.
"""
