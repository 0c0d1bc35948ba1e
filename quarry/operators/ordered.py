"""Work on ordered rows of a key, where one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.work import WorkTables


def sessions(events: DataFrame, key: str, ts: str = "ts", gap_seconds: int = 1800) -> DataFrame:
    """Split each key's events wherever ``gap_seconds`` or more pass without one.

    Returns ``key, session_start, session_end, requests``. Within a time range shorter than the gap
    no session can end, so every range of a key is counted before the shuffle to one row: its first
    and last event and their number. Only these rows are put in order to find the gaps between
    them, at most one per key and gap of time, however busy the key.
    """
    ranges = (events.groupBy(F.col(key).alias("key"), F.floor(F.unix_seconds(ts) / gap_seconds).alias("range"))
              .agg(F.min(ts).alias("first"), F.max(ts).alias("last"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy("key").orderBy("range")
    before = F.lag("last").over(in_order)
    starts = ranges.select("*", F.when(F.unix_micros("first") - F.unix_micros(before) < gap_seconds * 1_000_000, 0)
                           .otherwise(1).alias("starts"))
    return (starts.select("*", F.sum("starts").over(in_order).alias("session"))
            .groupBy("key", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("requests"))
            .select(F.col("key").alias(key), "session_start", "session_end", "requests"))


def in_ranges(rows: DataFrame, order: Sequence[str], tables: WorkTables) -> DataFrame:
    """``rows`` with ``_range``, the number of the equally large part of the sort order that holds them.

    Rows with equal ``order`` share a range. A key at the head of the order may span many ranges, so
    a window over (key, ``_range``) needs no more than a range in one task; what reaches across
    borders is then settled between one row per key and range.
    """
    return tables.keep(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))


def next_match(rows: DataFrame, key: str, ts: str, wanted, tie: Sequence[str], found: Sequence[str],
               tables: WorkTables) -> DataFrame:
    """``rows`` with ``next``, a struct of ``ts``, ``tie`` and ``found`` of the key's next wanted row.

    That is the wanted row with the same key and the earliest later ``ts``, ties by ``tie``
    ascending; an equal ``ts`` is not later. NULL where none follows.
    """
    candidate = F.when(wanted, F.struct(ts, *tie, *found))
    placed = in_ranges(rows.withColumn("_candidate", candidate), [key, ts], tables)
    later = Window.partitionBy("_range", key).orderBy(-F.unix_micros(ts)).rangeBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy(key, "_range").agg(F.min("_candidate").alias("_first"))
    beyond = Window.partitionBy(key).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select(key, "_range", F.min("_first").over(beyond).alias("_following"))
    return (placed.withColumn("_here", F.min("_candidate").over(later)).join(following, [key, "_range"])
            .select(*rows.columns, F.coalesce("_here", "_following").alias("next")))
