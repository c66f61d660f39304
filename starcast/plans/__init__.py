"""Predefined jobs. Each takes a SparkSession and an input data directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL,
which the tests use as the reference implementation.
"""
