"""Batch jobs.

Each job takes a SparkSession and the directory of the retail tables, and returns a DataFrame. Jobs that write tables or
models also take ``output_dir``, which defaults to a temporary directory scoped to the application's lifetime.
"""
