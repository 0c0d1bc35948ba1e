"""Operators that prepare a text corpus for training language models.

Each module holds one operator as a function of DataFrames, and a query function of
``(spark, tables_dir)`` that applies it to the stored ``documents`` or ``pages`` table.
"""
