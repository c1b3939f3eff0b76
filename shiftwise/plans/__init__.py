"""Layer jobs and the catalog of queries runnable as ``(spark, raw_dir)``."""
