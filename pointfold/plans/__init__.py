"""Built-in jobs for the taxi tables.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write data also take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries, which the
tests use as reference implementations.
"""
