"""Batch jobs.

Each job takes a SparkSession and the location of its input tables, and returns a DataFrame.
Jobs that write data also take an output directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql.py`` with equivalent DuckDB queries.
"""
