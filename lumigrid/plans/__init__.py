"""Batch jobs. Each takes a Spark session and a directory of input tables and returns its result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A job's ``*_sql`` module holds the equivalent query in DuckDB SQL.
"""
