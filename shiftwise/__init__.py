"""shiftwise: workforce analytics for a grocery retailer, built on Spark.

The package turns raw HR and store extracts into typed staging tables, a star
schema (four dimensions and an employee-month fact) and a set of analytical
views, all as lazy Spark DataFrames.  Sub-packages:

* ``functions``  - column expressions (null tokens, lenient dates, flags,
  exact means, half-even rounding, labelled bins).
* ``sources``    - readers for raw extracts and published tables, and the
  table writer that publishes Parquet and CSV copies atomically.
* ``operators``  - DataFrame -> DataFrame transformations: staging, the star
  schema, views, deduplication, hierarchy, quality and store analytics.
* ``plans``      - layer jobs (staging, analytics, full refresh, restart,
  BI export, incremental merges) and the ``(spark, raw_dir)`` query catalog.
* ``streaming``  - Structured Streaming versions of the ingest and running
  aggregate jobs.
"""

__version__ = "0.1.0"
