"""Generated digit messages against a brute-force computation of the same digits."""

import hashlib
import os

from pyspark.sql import functions as F

from quarry.plans.topics import message_words
from quarry.streaming import generator as G


def _expected(message_id: int, words: int, seed: int) -> str:
    digits = [int(hashlib.md5(f"{seed}:{message_id}:{pos}".encode()).hexdigest()[:8], 16) % 10
              for pos in range(words)]
    return "XXXX".join(str(d) for d in digits)


def test_digits_match_brute_force(spark):
    rows = G.digit_messages(spark.range(50), 5, seed=42).collect()
    assert all(r.key is None for r in rows)
    assert sorted(r.value for r in rows) == sorted(_expected(i, 5, 42) for i in range(50))


def test_regenerated_messages_keep_word_counts(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
    stored = records.filter(F.col("topic") == "input-topic")
    fresh = G.regenerate_like(records, "input-topic")
    assert fresh.count() == stored.count()
    stored_words = message_words(stored.select(F.col("value").cast("string").alias("value"))).count()
    assert message_words(fresh).count() == stored_words
    assert fresh.filter(~F.col("value").rlike("^([0-9](XXXX[0-9])*)?$")).count() == 0


def test_rate_stream_generates_keyless_messages(spark):
    import time
    stream = G.rate_messages(spark, rows_per_second=50, words=5, seed=7)
    query = (stream.writeStream.format("memory").queryName("generated_messages")
             .outputMode("append").trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("generated_messages").count() < 20:
            time.sleep(1)
    finally:
        query.stop()
    rows = spark.table("generated_messages").collect()
    assert len(rows) >= 20
    assert all(r.key is None and len(r.value.split("XXXX")) == 5 for r in rows)
    assert all(all(d in "0123456789" for d in r.value.split("XXXX")) for r in rows)
