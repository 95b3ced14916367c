"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory holds the tables in :data:`slateworks.schemas.TABLE_SCHEMAS` and is treated as read-only. Queries
write any output to a new directory under ``spark.checkpoint.dir``; use :mod:`slateworks.jobs` to choose output paths.
"""
