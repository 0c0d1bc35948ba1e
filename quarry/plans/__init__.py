"""Batch jobs. Each query function takes ``(spark, tables_dir)`` and returns a DataFrame."""
