"""Broker and socket options, recorded by a stand-in for Spark's readers and writers."""

import json

import pytest
from pyspark.sql import functions as F

from quarry.sources import broker as B
from quarry.sources.tables import stream_table
from quarry.streaming import generator, topics
from quarry.streaming.runner import run_available


class Recorder:
    """Notes format and options of everything opened through it; ``load`` gives ``rows``."""

    def __init__(self, rows=None):
        self.rows, self.opened = rows, []
        self.readStream = self.writeStream = self.write = self

    def format(self, name):
        self.opened.append({"format": name})
        return self

    def option(self, key, value):
        self.opened[-1][key] = value
        return self

    def load(self):
        return self.rows

    def start(self):
        return self

    def select(self, *columns):
        return self

    save = awaitTermination = start


@pytest.mark.parametrize("readers,dealt", [(2, [[0, 2, 4], [1, 3]]), (9, [[0], [1], [2], [3], [4]])])
def test_readers_of_one_group_share_the_partitions(spark, readers, dealt):
    session = Recorder(spark.range(3))
    merged = B.grouped_readers(session, "host:1", "numbers", 5, "readers", readers)
    assert merged.count() == 3 * len(dealt)
    assert [json.loads(o["assign"])["numbers"] for o in session.opened] == dealt
    assert {(o["format"], o["kafka.group.id"], o["kafka.bootstrap.servers"]) for o in session.opened} == {
        ("kafka", "readers", "host:1")}


def test_subscription_and_socket_options(spark):
    session = Recorder(spark.range(1).withColumn("timestamp", F.current_timestamp()))
    B.broker_stream(session, "host:1", "a, b", min_partitions=7)
    assert B.socket_stream(session, "localhost", 99).columns == ["id", "arrived_at"]
    broker, socket = session.opened
    assert broker == {"format": "kafka", "kafka.bootstrap.servers": "host:1", "startingOffsets": "earliest",
                      "subscribe": "a,b", "minPartitions": "7"}
    assert socket == {"format": "socket", "host": "localhost", "port": 99, "includeTimestamp": "true"}


def test_publishing_options():
    messages = Recorder()
    generator.publish_messages(messages, "host:1", "numbers", "/checkpoint")
    assert messages.opened == [{"format": "kafka", "kafka.bootstrap.servers": "host:1", "topic": "numbers",
                                "checkpointLocation": "/checkpoint"}]


def test_merged_streams_keep_every_record(spark, sf0001, scratch):
    records = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    for reader in range(3):
        records.filter(F.col("partition") % 3 == reader).write.parquet(f"{scratch}/r{reader}.parquet")
    merged = B.union_streams([stream_table(spark, scratch, f"r{reader}", B.BROKER_SCHEMA) for reader in range(3)])
    run_available(topics.parallel_values_job(merged, f"{scratch}/out", processing_partitions=2), f"{scratch}/checkpoint")
    wanted = B.message_values(records.filter(F.col("topic") == "input-topic"))
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == wanted.count() and got.exceptAll(wanted).isEmpty()
