"""Keyed counts and rankings.

Counting is a grouped ``count(*)``: Spark plans a partial aggregation before the
shuffle, so a hot key costs one row per map task in the exchange, not its row count.
Rankings use ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
followed by a merge of at most k rows per partition (``TakeOrderedAndProject``), and
per-group rankings use ``row_number() <= k``, which gets a map-side group limit
(``WindowGroupLimit``) so a hot group ships at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordering(by: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(by).desc()] + [F.col(k).asc() for k in keys]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """One row per distinct key with the number of rows holding it."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_counts(counts: DataFrame, keys: Sequence[str], by: str = "n") -> DataFrame:
    """Roll finer counts up to a coarser key (e.g. pair counts to visitor counts)."""
    return counts.groupBy(*keys).agg(F.sum(by).alias(by))


def top_k(df: DataFrame, by: str, keys: Sequence[str], k: int = 10,
          rank: str | None = "rank") -> DataFrame:
    """The k rows with the largest ``by``, ties broken by ``keys`` ascending.

    With ``rank`` set, a 1-based INT position is added; the window that numbers them
    runs over the at most k rows left after the top-k, not over the input.
    """
    order = _ordering(by, keys)
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], by: str, keys: Sequence[str],
                    k: int, rank: str = "rank") -> DataFrame:
    """For each group, its k rows with the largest ``by``, ties by ``keys`` ascending."""
    window = Window.partitionBy(*groups).orderBy(*_ordering(by, keys))
    return (df.withColumn(rank, F.row_number().over(window).cast("int"))
              .filter(F.col(rank) <= k))
