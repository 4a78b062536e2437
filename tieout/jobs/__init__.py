"""Job entry points. Each takes a SparkSession and a directory of tables, writes its files and returns its result.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB reference queries that the tests compare the jobs against.
"""
