"""Busiest endpoints of any range of hours, from stored hourly summaries of the access log.

A summary is a frequent-items sketch of bounded size. Summaries of several hours, or of lines
that arrive later for the same hour, combine into one whose error is the sum of theirs, so a range
is answered without the log: each estimate is within a thousandth of the range's requests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import access_log as L
from quarry.operators.counting import top_k_per_group
from quarry.session import fresh_dir
from quarry.sources.tables import read_table, spread_for_parsing
from quarry.streaming.tables import VersionedTable

#: Endpoints that a summary tracks. Estimates err by at most 3.5 / TRACKED of all requests, and not at
#: all while no more endpoints than three quarters of this occur.
TRACKED = 8192
HOUR = 3600


def _combined(sketch: str) -> Column:
    return F.call_function("approx_top_k_combine", F.col(sketch), F.lit(TRACKED))


def hourly_summaries(records: DataFrame) -> DataFrame:
    """One row per hour of event time: ``hour`` (its number since 1970), ``requests`` and ``summary``."""
    return records.groupBy(F.floor(F.unix_seconds("ts") / HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.call_function("approx_top_k_accumulate", "endpoint", F.lit(TRACKED)).alias("summary"))


def add_to_summaries(lines: DataFrame, folder: str) -> None:
    """Add access-log lines to the summaries stored in ``folder``; begins them if there are none."""
    table, spark = VersionedTable(folder), lines.sparkSession
    table.merge(hourly_summaries(L.access_records(lines)), ["hour"], table.last_batch(spark) + 1,
                lambda stored, fresh: stored.unionByName(fresh).groupBy("hour").agg(
                    F.sum("requests").alias("requests"), _combined("summary").alias("summary")))


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries in ``folder``, which ``add_to_summaries`` must have begun."""
    return VersionedTable(folder).read(spark, hourly_summaries(spark.createDataFrame([], "ts TIMESTAMP, endpoint STRING")).schema)


def top_endpoints(summaries: DataFrame, ranges: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest endpoints of each of ``ranges`` (first, last: numbers of hours, both included).

    Returns the range with ``endpoint``, ``n_estimate`` and ``rank``, ties by endpoint. Each range
    looks up its hours' summaries, so the work grows with the ranges' hours.
    """
    hours = ranges.select("first", "last", F.explode(F.sequence("first", "last")).alias("hour"))
    found = hours.join(summaries, "hour").groupBy("first", "last").agg(F.call_function(
        "approx_top_k_estimate", _combined("summary"), F.lit(TRACKED // 2)).alias("found"))
    rows = found.select("first", "last", F.inline("found")).select(
        "first", "last", F.col("item").alias("endpoint"), F.col("count").alias("n_estimate"))
    return top_k_per_group(rows, ["first", "last"], "n_estimate", ["endpoint"], k)


def last_day_at_every_hour(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest endpoints of the 24 hours up to the end of every hour with a request."""
    days = summaries.select((F.col("hour") - 23).alias("first"), F.col("hour").alias("last"))
    return top_endpoints(summaries, days, k).select(
        F.timestamp_seconds((F.col("last") + 1) * HOUR).alias("range_end"), "endpoint", "n_estimate", "rank")


def top_endpoints_last_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest endpoints of the last 24 hours at every hour, from summaries of the stored log."""
    folder = os.path.join(fresh_dir(spark, "hourly-tops"), "summaries")
    add_to_summaries(spread_for_parsing(read_table(spark, tables_dir, "access_lines")), folder)
    return last_day_at_every_hour(stored_summaries(spark, folder))
