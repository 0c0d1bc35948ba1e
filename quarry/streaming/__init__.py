"""Structured Streaming jobs: per-batch SQL, running totals, windows and reports.

Every job reads a streaming DataFrame (a broker topic, a socket, a folder of files or a
stored table replayed as a file stream) and keeps its progress in a checkpoint folder,
so a stopped job resumes where it stopped. Results are written per micro-batch under
``batch_id=N`` with overwrite, which makes a replayed batch replace its own output
instead of adding to it.
"""
