"""Public entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a read-only input directory with one ``NAME.parquet`` per table. An entry point that
runs a job also takes ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory contains equivalent DuckDB queries for many entry points, used as references in the tests.
"""
