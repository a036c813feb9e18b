"""blotter: incident-report analytics on Spark.

Every analysis is a function from DataFrames to a DataFrame built from
native Spark expressions, so Catalyst can prune columns, push filters
into the Parquet scan and plan partial aggregation.  ``blotter.queries``
binds each analysis to the stored tables; ``python -m blotter`` runs one.
"""

__version__ = "0.1.0"
