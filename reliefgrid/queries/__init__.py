"""Predefined queries that run the jobs over a folder of Parquet tables.

Each query takes a SparkSession and that folder, and returns a DataFrame. Queries that write data
also take ``output``, which defaults to a new folder under ``spark.checkpoint.dir``. The files in
``sql/`` are reference implementations in plain DuckDB SQL, and the tests compare the two results.
"""
