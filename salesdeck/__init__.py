"""salesdeck: retail sales analytics on Spark.

A star schema of sales (``fact_sales``) with calendar, product, store and
customer dimensions, plus a web accounts table and raw batches of sign-ups and
logins.  Every job is a function from DataFrames to DataFrames built from
Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation before each shuffle.

Subpackages:

* ``sources``   typed scans of the tables and writers of warehouse tables
* ``functions`` column expressions (text rules, calendar, keyed draws, money text)
* ``operators`` reusable DataFrame operators (copy removal, collation grouping,
  dense numbering, chart shaping)
* ``plans``     the analytic and loading jobs
* ``streaming`` Structured Streaming versions of the incremental jobs
* ``jobs``      one entry point per job taking ``(spark, folder)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
