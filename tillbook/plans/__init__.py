"""Predefined queries over a directory of the shop's tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the written data.
Each query that can be expressed in plain SQL has reference SQL alongside it, in DuckDB's dialect and
not optimized for scale. It documents the expected result, and the tests validate the query against it.
"""
