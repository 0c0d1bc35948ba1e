"""The audit stream job and its running totals.

``audit_batch_job`` is the whole job: it keeps the audit topic's messages, extracts
their records and counts commands with SQL over each micro-batch's records, storing
every batch's full result under its batch (replaced if the batch is replayed) together
with the batch's message and record counters. ``running_command_job`` keeps all-time
per-command totals as streaming state and upserts changed totals after every batch.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.patterns import AUDIT_RECORD_PATTERN
from quarry.operators import audit as AU
from quarry.session import fresh_dir
from quarry.sources import broker as B
from quarry.sources.tables import stream_table
from quarry.streaming.runner import DEFAULT_INTERVAL, run_available, run_stream
from quarry.streaming.tables import current_rows, read_batches, upsert_writer, write_batch

BATCH_VIEW = "audit_records"
BATCH_COUNT_SQL = f"""
SELECT window(timestamp, '100 seconds').start AS batch_start, command,
       count(*) AS invocation_count
FROM {BATCH_VIEW}
GROUP BY 1, 2"""

COUNTS_SCHEMA = "batch_start TIMESTAMP, command STRING, invocation_count BIGINT"
COUNTERS_SCHEMA = "messages_in BIGINT, records_out BIGINT"


def counters(audit_rows: DataFrame) -> list:
    value = F.col("value").cast("string")
    return [F.count(F.lit(1)).alias("messages_in"),
            F.count_if(value.isNotNull() & value.rlike(AUDIT_RECORD_PATTERN)).alias("records_out")]


def audit_batch_job(records: DataFrame, out: str):
    """Per-batch command counts and counters of a broker-record stream.

    Writes ``out/counts/batch_id=N`` (batch_start, command, invocation_count) and
    ``out/counters/batch_id=N`` (messages_in, records_out). The counters are also
    published as observed metrics named ``audit_counters`` in the query progress.
    """
    audit_rows = records.filter(F.col("topic") == AU.AUDIT_TOPIC)
    observed = audit_rows.observe("audit_counters", *counters(audit_rows))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            recs = AU.audit_records(AU.audit_messages(batch), keep=("timestamp",))
            recs.createOrReplaceTempView(BATCH_VIEW)
            write_batch(batch.sparkSession.sql(BATCH_COUNT_SQL), os.path.join(out, "counts"), batch_id)
            write_batch(batch.agg(*counters(batch)), os.path.join(out, "counters"), batch_id)
        finally:
            batch.unpersist()

    return observed.writeStream.foreachBatch(per_batch)


def batch_counts(spark: SparkSession, out: str) -> DataFrame:
    """Command counts per 100-second batch from the stored batch results."""
    stored = read_batches(spark, os.path.join(out, "counts"), COUNTS_SCHEMA)
    return (stored.groupBy("batch_start", "command")
            .agg(F.sum("invocation_count").alias("invocation_count")))


def total_counters(spark: SparkSession, out: str) -> DataFrame:
    stored = read_batches(spark, os.path.join(out, "counters"), COUNTERS_SCHEMA)
    return stored.agg(F.coalesce(F.sum("messages_in"), F.lit(0)).cast("bigint").alias("messages_in"),
                      F.coalesce(F.sum("records_out"), F.lit(0)).cast("bigint").alias("records_out"))


def running_command_job(records: DataFrame, out: str):
    """All-time command totals as streaming state; each batch upserts the changed ones into a table keyed by command."""
    recs = AU.audit_records(AU.audit_messages(records), keep=())
    totals = recs.groupBy("command").agg(F.count(F.lit(1)).alias("invocation_count"))
    return totals.writeStream.outputMode("update").foreachBatch(upsert_writer(out, ["command"]))


def running_command_counts(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, "command STRING, invocation_count BIGINT")


def users_per_hour_job(records: DataFrame, out: str, lg_k: int = 14):
    """Estimated distinct audit users per hour of record time, upserted per batch."""
    recs = AU.audit_records(AU.audit_messages(records), keep=("timestamp",))
    hourly = recs.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).alias("users"))
    return (hourly.select(F.col("w.start").alias("window_start"), "users")
            .writeStream.outputMode("update").foreachBatch(upsert_writer(out, ["window_start"])))


def users_per_hour(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, "window_start TIMESTAMP, users BIGINT")


# ---------------------------------------------------------------- runs over stored records

def _replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "topic_records", B.BROKER_SCHEMA)


def command_counts_per_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "audit-batches")
    run_available(audit_batch_job(_replay(spark, tables_dir), os.path.join(work, "out")),
                  os.path.join(work, "checkpoint"))
    return batch_counts(spark, os.path.join(work, "out"))


def message_counters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "audit-counters")
    run_available(audit_batch_job(_replay(spark, tables_dir), os.path.join(work, "out")),
                  os.path.join(work, "checkpoint"))
    return total_counters(spark, os.path.join(work, "out"))


def running_command_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "running-commands")
    run_available(running_command_job(_replay(spark, tables_dir), os.path.join(work, "out")),
                  os.path.join(work, "checkpoint"))
    return running_command_counts(spark, os.path.join(work, "out"))


def users_per_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "users-per-hour")
    run_available(users_per_hour_job(_replay(spark, tables_dir), os.path.join(work, "out")),
                  os.path.join(work, "checkpoint"))
    return users_per_hour(spark, os.path.join(work, "out"))


# ---------------------------------------------------------------- the command-line job

def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Count audit commands per 100-second batch")
    parser.add_argument("--brokers", required=True, help="broker addresses, host:port,...")
    parser.add_argument("--group", required=True, help="consumer group id prefix")
    parser.add_argument("--topics", default="audit", help="comma-separated topic list")
    parser.add_argument("--out", required=True, help="result folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--interval", default=DEFAULT_INTERVAL)
    args = parser.parse_args(argv)
    from quarry.session import build_session
    # a stream keeps its shuffle partition count for life (one state store each)
    spark = build_session("audit-stream", conf={"spark.sql.shuffle.partitions": "200"})
    records = B.broker_stream(spark, args.brokers, args.topics, group_id_prefix=args.group)
    run_stream(audit_batch_job(records, args.out), args.checkpoint, args.interval).awaitTermination()


if __name__ == "__main__":
    main()
