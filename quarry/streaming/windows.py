"""Streaming row counts per time window, kept as state and upserted after every batch.

A window's count changes while rows for it keep arriving, so the job runs in update
mode and upserts the changed windows into a table with one row per window. No watermark is set, so late rows still count in their window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.broker import BROKER_SCHEMA
from quarry.sources.tables import stream_table
from quarry.streaming.runner import run_available
from quarry.streaming.tables import current_rows, upsert_writer


def window_counts_job(rows: DataFrame, time_column: str, out: str, count_name: str,
                      length: str = "100 seconds"):
    """Rows per epoch-aligned, half-open window of ``time_column``."""
    counts = rows.groupBy(F.window(time_column, length).alias("w")).agg(
        F.count(F.lit(1)).alias(count_name))
    return (counts.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), count_name)
            .writeStream.outputMode("update").foreachBatch(upsert_writer(out, ["window_start"])))


def window_counts(spark: SparkSession, out: str, count_name: str) -> DataFrame:
    return current_rows(spark, out,
                        f"window_start TIMESTAMP, window_end TIMESTAMP, {count_name} BIGINT")


def arrival_window_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines received per 100-second window of arrival time, from the stored lines as a stream."""
    from quarry.streaming.access import LINES_SCHEMA
    work = fresh_dir(spark, "arrival-windows")
    out = os.path.join(work, "out")
    lines = stream_table(spark, tables_dir, "access_lines", LINES_SCHEMA)
    run_available(window_counts_job(lines, "arrived_at", out, "lines"), os.path.join(work, "checkpoint"))
    return window_counts(spark, out, "lines")


def topic_window_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input-topic messages per 100-second window of record time, from the stored topic."""
    work = fresh_dir(spark, "topic-windows")
    out = os.path.join(work, "out")
    records = stream_table(spark, tables_dir, "topic_records", BROKER_SCHEMA)
    rows = records.filter(F.col("topic") == "input-topic")
    run_available(window_counts_job(rows, "timestamp", out, "messages"), os.path.join(work, "checkpoint"))
    return window_counts(spark, out, "messages")
