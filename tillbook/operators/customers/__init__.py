"""Customer analytics: identity, purchase frequency and spend.

There is no customer table: customers are identified by the free-text name on an order line. Names
such as ``Guest`` can be heavily skewed, so every report pre-aggregates the lines before sorting or
collecting per name.
"""
