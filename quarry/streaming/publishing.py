"""The publishing stream job: audit records taken from one topic and published to another.

Every matching audit message gives one message, without a key, whose value is the record's
decision, user, command and path joined by tabs. A restarted job goes on after the last batch
that it finished. A batch that was interrupted is published again, so no record is lost; a
broker topic may then hold some twice, while a folder's copy of that batch is replaced.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.patterns import AUDIT_FIELDS
from quarry.operators import audit as AU
from quarry.session import fresh_dir
from quarry.sources import broker as B
from quarry.sources.tables import stream_table
from quarry.streaming.audit import counters
from quarry.streaming.runner import DEFAULT_INTERVAL, run_available, run_stream
from quarry.streaming.tables import read_batches, write_batch

MESSAGE_SCHEMA = "key STRING, value STRING"


def record_messages(records: DataFrame) -> DataFrame:
    """The messages (key, value) to publish for the audit records among broker ``records``."""
    found = AU.audit_records(AU.audit_messages(records), keep=())
    return B.broker_sink_frame(found.select(F.concat_ws("\t", *AUDIT_FIELDS).alias("value")))


def publish_records_job(records: DataFrame, publish: Callable[[DataFrame, int], None], counts: str):
    """Publish each micro-batch's records with ``publish(messages, batch_id)``.

    Messages read and records published are stored per batch in the folder ``counts``, once the
    batch is out.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish(record_messages(batch), batch_id)
            write_batch(batch.agg(*counters(batch)), counts, batch_id)
        finally:
            batch.unpersist()

    return records.filter(F.col("topic") == AU.AUDIT_TOPIC).writeStream.foreachBatch(per_batch)


def to_topic(servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """Publish to a broker topic."""
    return lambda messages, _: B.write_to_broker(messages, servers, topic)


def to_folder(folder: str) -> Callable[[DataFrame, int], None]:
    """Publish to a folder, one subfolder per batch, for consumers that read files."""
    return lambda messages, batch_id: write_batch(messages, folder, batch_id)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """All messages published to a folder."""
    return read_batches(spark, folder, MESSAGE_SCHEMA).select("key", "value")


# ---------------------------------------------------------------- runs over stored records

def publish_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages published for the stored audit topic, replayed as a stream."""
    work = fresh_dir(spark, "publish-records")
    out = os.path.join(work, "out")
    records = stream_table(spark, tables_dir, "topic_records", B.BROKER_SCHEMA)
    run_available(publish_records_job(records, to_folder(out), os.path.join(work, "counts")), os.path.join(work, "checkpoint"))
    return published(spark, out)


# ---------------------------------------------------------------- the command-line job

def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Publish the audit records of one topic to another")
    parser.add_argument("--brokers", required=True, help="broker addresses, host:port,...")
    parser.add_argument("--topic", default=AU.AUDIT_TOPIC, help="topic to read")
    parser.add_argument("--output-topic", required=True, help="topic to publish to")
    parser.add_argument("--counts", required=True, help="folder for the numbers of messages read and published")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--interval", default=DEFAULT_INTERVAL)
    args = parser.parse_args(argv)
    from quarry.session import build_session
    spark = build_session("publish-records")
    records = B.broker_stream(spark, args.brokers, args.topic).withColumn("topic", F.lit(AU.AUDIT_TOPIC))
    job = publish_records_job(records, to_topic(args.brokers, args.output_topic), args.counts)
    run_stream(job, args.checkpoint, args.interval).awaitTermination()


if __name__ == "__main__":
    main()


# ---------------------------------------------------------------- the result stated in SQL (DuckDB)

PUBLISHED_RECORDS_SQL = r"""
SELECT CAST(NULL AS VARCHAR) AS key, concat_ws(chr(9), g.a, g.u, g.c, g.s) AS value
FROM (SELECT regexp_extract(decode(value), 'allowed=(\S+)\s+user=(\S+)\s+cmd=(\S+)\s+src=(\S+)', ['a', 'u', 'c', 's']) AS g
      FROM topic_records WHERE topic = 'audit' AND value IS NOT NULL
        AND regexp_matches(decode(value), 'allowed=(\S+)\s+user=(\S+)\s+cmd=(\S+)\s+src=(\S+)'))"""
