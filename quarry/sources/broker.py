"""Broker (Kafka) records: readers, the value projection, decoding and the writer.

A broker source yields ``key, value`` as bytes plus the record position
(``topic, partition, offset``) and its creation ``timestamp``. The same schema is used
for records archived as parquet, so every job runs unchanged on a live topic or on a
stored copy of one.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROKER_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

POSITION = ("topic", "partition", "offset")


def _topic_list(topics: str | Sequence[str]) -> str:
    if isinstance(topics, str):
        return ",".join(t.strip() for t in topics.split(",") if t.strip())
    return ",".join(topics)


def broker_stream(spark: SparkSession, servers: str,
                  topics: str | Sequence[str] | Mapping[str, Sequence[int]],
                  starting_offsets: str = "earliest", group_id_prefix: str | None = None,
                  group_id: str | None = None,
                  min_partitions: int | None = None,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a comma-separated topic list at the given broker addresses.

    A mapping of topics to partition numbers reads those partitions only. Read positions are
    kept in the query's checkpoint, so a restarted query resumes where it stopped; it fails
    if records it has not read have expired at the broker. ``min_partitions`` asks for more
    reading tasks than the topic has partitions.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting_offsets))
    if isinstance(topics, Mapping):
        reader = reader.option("assign", json.dumps({t: list(p) for t, p in topics.items()}))
    else:
        reader = reader.option("subscribe", _topic_list(topics))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def grouped_readers(spark: SparkSession, servers: str, topic: str, partitions: int, group_id: str,
                    readers: int = 5, starting_offsets: str = "earliest") -> DataFrame:
    """One topic read by several readers of one consumer group, merged with duplicates kept.

    The topic's ``partitions`` are dealt out among the readers, so each record is read once;
    readers beyond the number of partitions would have nothing to read and are not opened.
    """
    return union_streams([
        broker_stream(spark, servers, {topic: range(reader, partitions, readers)}, starting_offsets, group_id=group_id)
        for reader in range(min(readers, partitions))])


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket with their arrival time (``value``, ``arrived_at``).

    A socket cannot replay after a failure, so use it for trials, a broker or a
    folder for production.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", "true").load()
            .withColumnRenamed("timestamp", "arrived_at"))


def decode_records(records: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 text (NULL stays NULL), position and time unchanged."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp")


def of_topics(records: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Keep the records of the listed topics."""
    wanted = _topic_list(topics).split(",")
    return records.filter(F.col("topic").isin(wanted))


def message_values(records: DataFrame) -> DataFrame:
    """Drop the key and position: only the message text is kept."""
    return records.select(F.col("value").cast("string").alias("value"))


def union_streams(streams: Sequence[DataFrame]) -> DataFrame:
    """Merge several streams (or tables) with the same columns, keeping duplicates."""
    merged = streams[0]
    for other in streams[1:]:
        merged = merged.unionByName(other)
    return merged


def broker_sink_frame(values: DataFrame, value: str = "value") -> DataFrame:
    """Shape rows for the broker writer: a NULL key and the text value."""
    return values.select(F.lit(None).cast("string").alias("key"),
                         F.col(value).cast("string").alias("value"))


def write_to_broker(values: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of text values to ``topic`` with no key (at-least-once)."""
    (broker_sink_frame(values).write.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
