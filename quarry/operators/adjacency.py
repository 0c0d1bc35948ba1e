"""Adjacency listings: ``<id>: <target> <target> ...`` lines to typed link tables.

A line is valid when the text before its first ':' is ASCII digits once spaces and tabs
are trimmed (leading zeros allowed). Its targets are the all-digit tokens between the
first and second ':', split on spaces and tabs; other tokens and any text after a second
':' are ignored, and an empty list is valid. A number beyond BIGINT is no id: as the line's
id it makes the line a reject, as a target it is ignored. Every other line is a reject, kept aside
unchanged instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import trim_control, trim_space_tab

DIGITS = r"\A[0-9]+\z"
TARGET_SEPARATORS = "[ \t]+"


def _first_field(value: Column) -> Column:
    """Text before the first ':' (the whole line when there is none)."""
    return F.substring_index(value, ":", 1)


def _second_field(value: Column) -> Column:
    """Text between the first and second ':' (to the end when there is no second)."""
    after_first = F.substr(value, F.instr(value, ":") + 1)
    return F.substring_index(after_first, ":", 1)


def lines_to_table(lines: DataFrame, names: list[str], sep: str, value: str = "value") -> DataFrame:
    """Delimited lines to named, nullable string columns (a missing field is NULL).

    ``sep`` is a regular expression; fields are read by position, so a line with
    fewer fields leaves the last columns NULL instead of failing.
    """
    parts = F.split(F.col(value), sep)
    return lines.select(*[F.get(parts, i).alias(name) for i, name in enumerate(names)])


def adjacency_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """The listing's two-column string form: ``page_id`` text and ``outlinks_page_id`` text.

    The target text is stripped of characters up to U+0020 at both ends, and is NULL
    for a line without ':'.
    """
    v = F.col(value)
    has_colon = F.instr(v, ":") > 0
    return lines.select(
        _first_field(v).alias("page_id"),
        F.when(has_colon, trim_control(_second_field(v))).alias("outlinks_page_id"))


def _parsed(lines: DataFrame, value: str) -> DataFrame:
    """Input columns plus ``_valid``, ``_page_id`` and ``_outlinks`` (NULL for rejects)."""
    v = F.col(value)
    source_text = trim_space_tab(_first_field(v))
    valid = (F.instr(v, ":") > 0) & source_text.rlike(DIGITS) & source_text.try_cast("bigint").isNotNull()
    tokens = F.split(_second_field(v), TARGET_SEPARATORS)
    targets = F.transform(F.filter(tokens, lambda t: t.rlike(DIGITS) & t.try_cast("bigint").isNotNull()),
                          lambda t: t.try_cast("bigint"))
    return lines.select(
        "*",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        F.when(valid, source_text.try_cast("bigint")).alias("_page_id"),
        F.when(valid, targets).alias("_outlinks"))


def parse_adjacency(lines: DataFrame, value: str = "value") -> DataFrame:
    """Valid lines as ``page_id BIGINT, outlinks ARRAY<BIGINT>`` (line order, repeats kept).

    Valid lines are emitted by a generator rather than a filter, so the line is parsed
    once: a filter would be pushed below the parsing and evaluate it a second time.
    """
    parsed = _parsed(lines, value)
    row = F.struct(F.col("_page_id").alias("page_id"), F.col("_outlinks").alias("outlinks"))
    return parsed.select(F.inline(F.when(F.col("_valid"), F.array(row))))


def adjacency_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that are not valid adjacency lines, unchanged."""
    parsed = _parsed(lines, value)
    return parsed.filter(~F.col("_valid")).select(value)


def link_edges(adjacency: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per target occurrence; repeats and untitled targets kept."""
    return adjacency.select(F.col("page_id").alias("src"),
                            F.explode("outlinks").alias("dst"))


def linking_pages(adjacency: DataFrame) -> DataFrame:
    """Distinct ids that have a valid line, empty lists included."""
    return adjacency.select("page_id").distinct()


def linked_pages(edges: DataFrame) -> DataFrame:
    """Distinct ids that some valid line links to."""
    return edges.select(F.col("dst").alias("page_id")).distinct()


def distinct_arcs(edges: DataFrame, node_count: int | None = None) -> DataFrame:
    """Distinct ``(src, dst)`` pairs; with ``node_count``, only arcs between ids below it."""
    arcs = edges
    if node_count is not None:
        arcs = arcs.filter((F.col("src") < node_count) & (F.col("dst") < node_count))
    return arcs.select("src", "dst").distinct()
