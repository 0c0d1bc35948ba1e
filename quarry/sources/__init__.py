"""Readers and writers: parquet tables, CSV and text files, broker records and text sinks."""
