"""Reports implemented as transformations of typed DataFrames, grouped by subject area.

Unless documented otherwise, string comparisons are exact and rows are not deduplicated. Revenue is
a line's quantity times the current menu price, so lines with no matching menu item contribute none.
"""
