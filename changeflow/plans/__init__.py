"""Named queries that run each job against a directory of Parquet tables.

A query takes ``(spark, data_dir)`` and returns a DataFrame. It never modifies ``data_dir``; output
goes to a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have a
reference SQL file alongside them, and the tests compare the two results.
"""
