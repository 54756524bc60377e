"""Spark jobs. Each takes ``(spark, data_dir)`` and returns its main result as a DataFrame.

Jobs that write tables also accept an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Modules ending in ``_sql`` contain the equivalent DuckDB reference
queries, which the tests use to validate job output.
"""
