"""Hard-drive S.M.A.R.T. telemetry analytics on Spark.

Profiles snapshot columns, reports daily fleet statistics and failures, learns value bins
with two-stage one-dimensional k-means, mines the combinations of binned readings that are
frequent among failed and healthy drives, and follows those combinations over the records
leading up to a failure. Everything is a DataFrame job on Spark SQL and ``pyspark.ml``.
"""

__version__ = "0.1.0"
