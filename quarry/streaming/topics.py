"""Broker-topic stream jobs: decoded records, parallel value reading, dedup and word counts."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.counting import count_by
from quarry.plans.topics import INPUT_TOPIC, message_words
from quarry.session import fresh_dir
from quarry.sources import broker as B
from quarry.sources.tables import stream_table
from quarry.streaming.runner import DEFAULT_INTERVAL, run_available, run_stream
from quarry.streaming.tables import current_rows, upsert_writer

DEFAULT_TOPICS = ("audit", INPUT_TOPIC)


def topic_messages_job(records: DataFrame, out: str, topics=DEFAULT_TOPICS):
    """Decoded records of the listed topics, appended to a parquet folder (exactly once)."""
    decoded = B.decode_records(B.of_topics(records, topics))
    return decoded.writeStream.format("parquet").option("path", out).outputMode("append")


def parallel_values_job(records: DataFrame, out: str, topic: str = INPUT_TOPIC,
                        processing_partitions: int = 1):
    """Values of one topic, processed with a parallelism set apart from the readers'.

    ``records`` may be the merged stream of several readers (``broker.grouped_readers``).
    The rows are redistributed over ``processing_partitions`` tasks; the default of one
    suits a small topic only, as all rows then pass through one task.
    """
    values = B.message_values(records.filter(F.col("topic") == topic))
    return (values.repartition(processing_partitions)
            .writeStream.format("parquet").option("path", out).outputMode("append"))


def dedup_job(records: DataFrame, out: str):
    """Each (topic, partition, offset) once, also across restarts (positions kept as state)."""
    return (records.dropDuplicates(list(B.POSITION))
            .writeStream.format("parquet").option("path", out).outputMode("append"))


def word_count_job(records: DataFrame, out: str, topic: str = INPUT_TOPIC):
    """Running count of each word of the digit messages, upserted after every batch."""
    values = B.message_values(records.filter(F.col("topic") == topic))
    totals = count_by(message_words(values), ["word"], "n")
    return totals.writeStream.outputMode("update").foreachBatch(upsert_writer(out, ["word"]))


def word_counts(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, "word STRING, n BIGINT")


# ---------------------------------------------------------------- runs over stored records

def _replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "topic_records", B.BROKER_SCHEMA)


def _run_to_folder(spark: SparkSession, tables_dir: str, purpose: str, job) -> DataFrame:
    work = fresh_dir(spark, purpose)
    out = os.path.join(work, "out")
    run_available(job(_replay(spark, tables_dir), out), os.path.join(work, "checkpoint"))
    return spark.read.parquet(out)


def topic_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_to_folder(spark, tables_dir, "topic-messages", topic_messages_job)


def parallel_values_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = partial(parallel_values_job, processing_partitions=spark.sparkContext.defaultParallelism)
    return _run_to_folder(spark, tables_dir, "parallel-values", job)


def dedup_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_to_folder(spark, tables_dir, "dedup", dedup_job)


def word_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "word-counts")
    out = os.path.join(work, "out")
    run_available(word_count_job(_replay(spark, tables_dir), out), os.path.join(work, "checkpoint"))
    return word_counts(spark, out)


# ---------------------------------------------------------------- the command-line job

def main(argv: list[str] | None = None) -> None:
    import argparse

    parser = argparse.ArgumentParser(description="Store one topic's message values, read by several readers of one group")
    parser.add_argument("--brokers", required=True, help="broker addresses, host:port,...")
    parser.add_argument("--topic", default=INPUT_TOPIC)
    parser.add_argument("--partitions", type=int, required=True, help="number of partitions of the topic")
    parser.add_argument("--group", required=True, help="consumer group id")
    parser.add_argument("--readers", type=int, default=5)
    parser.add_argument("--processing-partitions", type=int, default=8)
    parser.add_argument("--out", required=True, help="result folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--interval", default=DEFAULT_INTERVAL)
    args = parser.parse_args(argv)
    from quarry.session import build_session
    spark = build_session("topic-values")
    records = B.grouped_readers(spark, args.brokers, args.topic, args.partitions, args.group, args.readers)
    job = parallel_values_job(records, args.out, args.topic, args.processing_partitions)
    run_stream(job, args.checkpoint, args.interval).awaitTermination()


if __name__ == "__main__":
    main()
