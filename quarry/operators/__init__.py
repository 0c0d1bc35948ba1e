"""Reusable DataFrame operators: counting, ranking, parsing, numbering and sketches."""
