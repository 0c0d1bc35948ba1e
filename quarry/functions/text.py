"""Text expressions: blank-as-empty keys, Java-style trimming, splitting and joining."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020, the set Java's String.trim strips from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Space and tab, the separators of adjacency lines.
SPACE_AND_TAB = " \t"


def blank_if_null(column: str | Column) -> Column:
    """NULL and '' are one value in a key; both become ''."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col, F.lit(""))


def trim_control(column: str | Column) -> Column:
    """Strip characters up to U+0020 (tabs, line ends, other controls) from both ends."""
    col = F.col(column) if isinstance(column, str) else column
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def trim_space_tab(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.btrim(col, F.lit(SPACE_AND_TAB))


def split_fields(column: str | Column, pattern: str) -> Column:
    """Split on a regular expression; elements are read by position with ``F.get``."""
    col = F.col(column) if isinstance(column, str) else column
    return F.split(col, pattern)


def join_text(columns: Iterable[str | Column], sep: str, null_as: str = "") -> Column:
    """Join values into one string, writing NULL as ``null_as`` (``concat_ws`` would skip it)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.array_join(F.array(*cols), sep, null_as)
