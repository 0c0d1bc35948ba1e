"""Random digit messages for load tests of a topic, generated by Spark and published.

A message is ``words`` digits 0-9 joined by the literal ``XXXX`` (``3XXXX0XXXX7``); it
is published with no key. Digit ``pos`` of message ``id`` is taken from the MD5 of
``"<seed>:<id>:<pos>"``, so a run is reproducible and every task generates its own
messages without coordination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.patterns import MESSAGE_WORD_SEPARATOR
from quarry.sources import broker as B


def digits(message_id: Column, words: Column | int, seed: int) -> Column:
    """The digits of one message as an array of INT."""
    count = words if isinstance(words, Column) else F.lit(words)
    positions = F.sequence(F.lit(0), count - 1)
    def digit(pos: Column) -> Column:
        text = F.concat_ws(":", F.lit(str(seed)), message_id.cast("string"), pos.cast("string"))
        return (F.conv(F.substr(F.md5(text), F.lit(1), F.lit(8)), 16, 10).cast("bigint") % 10).cast("int")
    return F.when(count > 0, F.transform(positions, digit)).otherwise(F.array().cast("array<int>"))


def digit_messages(ids: DataFrame, words: Column | int = 5, seed: int = 42,
                   id_col: str = "id") -> DataFrame:
    """One keyless text message per row of ``ids``."""
    values = F.array_join(F.transform(digits(F.col(id_col), words, seed),
                                      lambda d: d.cast("string")), MESSAGE_WORD_SEPARATOR)
    return ids.select(F.lit(None).cast("string").alias("key"), values.alias("value"))


def rate_messages(spark: SparkSession, rows_per_second: int, words: int = 5,
                  seed: int = 42) -> DataFrame:
    """A stream of messages at a set rate (the ``rate`` source numbers rows 0, 1, ...)."""
    ticks = (spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
             .select(F.col("value").alias("id")))
    return digit_messages(ticks, words, seed)


def publish_messages(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Start publishing a message stream to ``topic`` (at-least-once)."""
    return (messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def regenerate_like(records: DataFrame, topic: str, seed: int = 42) -> DataFrame:
    """Fresh messages shaped like a stored topic: one per record, with as many words.

    Used to replay a recorded load pattern: the message count and word counts follow
    the stored records, the digits are new. Message ids are the record offsets within
    their partition, combined so that ids are unique across partitions.
    """
    rows = records.filter(F.col("topic") == topic)
    value = F.col("value").cast("string")
    words = F.when(value.isNull() | (value == ""), F.lit(0)).otherwise(
        F.size(F.filter(F.split(value, MESSAGE_WORD_SEPARATOR), lambda w: w != "")))
    ids = rows.select(F.xxhash64("partition", "offset").alias("id"), words.alias("words"))
    return digit_messages(ids, F.col("words"), seed)


def publish_frame_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a replay of the stored input topic's load would publish (key, value)."""
    from quarry.sources.tables import read_table
    return B.broker_sink_frame(regenerate_like(read_table(spark, tables_dir, "topic_records"),
                                               "input-topic"))


# ---------------------------------------------------------------- the command-line job

def main(argv: list[str] | None = None) -> None:
    import argparse

    parser = argparse.ArgumentParser(description="Publish random digit messages to a topic at a set rate")
    parser.add_argument("--brokers", required=True, help="broker addresses, host:port,...")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--rate", type=int, required=True, help="messages a second")
    parser.add_argument("--words", type=int, default=5, help="digits in a message")
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    args = parser.parse_args(argv)
    from quarry.session import build_session
    messages = rate_messages(build_session("message-generator"), args.rate, args.words, args.seed)
    publish_messages(messages, args.brokers, args.topic, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
