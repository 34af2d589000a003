"""Sales, customer, workforce and stock analytics for food-service businesses, built on Spark.

``operators`` and ``models`` transform DataFrames into reports. ``plans`` runs these reports, and
the jobs that maintain stored tables, against a directory of input tables. ``streaming`` updates
reports incrementally as rows arrive.
"""

__version__ = "0.1.0"
