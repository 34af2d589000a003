"""Market basket analysis.

An order consists of all lines with the same non-null order id. Its *basket* is the set of distinct
menu items on those lines, so basket size is bounded by the menu size regardless of the line count.
"""
