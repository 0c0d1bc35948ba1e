"""Broker-record jobs over a stored copy of the topics: audit records, counts and windows.

The stored table has the broker source's columns (``key``, ``value`` as bytes, ``topic``,
``partition``, ``offset``, ``timestamp``); a record delivered twice appears twice with the
same position. The streaming versions of these jobs are in ``quarry.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.patterns import AUDIT_RECORD_PATTERN, MESSAGE_WORD_SEPARATOR
from quarry.operators import audit as AU
from quarry.operators.counting import count_by
from quarry.operators.ordered import next_match
from quarry.sources import broker as B
from quarry.sources.tables import read_table, spread_for_parsing
from quarry.sources.work import WorkTables

INPUT_TOPIC = "input-topic"
BATCH = "100 seconds"


def dedup_positions(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; copies at one position are identical."""
    return records.dropDuplicates(list(B.POSITION))


def command_counts(records: DataFrame) -> DataFrame:
    recs = AU.audit_records(AU.audit_messages(records), keep=())
    return count_by(recs, ["command"], "invocation_count")


def command_counts_per_interval(records: DataFrame, interval: str = BATCH) -> DataFrame:
    """Commands counted within each epoch-aligned interval of record time."""
    recs = AU.audit_records(AU.audit_messages(records), keep=("timestamp",))
    return (recs.groupBy(F.window("timestamp", interval).start.alias("batch_start"), "command")
            .agg(F.count(F.lit(1)).alias("invocation_count")))


def user_command_counts(records: DataFrame) -> DataFrame:
    recs = AU.audit_records(AU.audit_messages(records), keep=())
    return count_by(recs, ["user_name", "command", "allowed"], "n")


def message_counters(records: DataFrame) -> DataFrame:
    """Audit messages consumed (NULL values included) and audit records produced."""
    audit = records.filter(F.col("topic") == AU.AUDIT_TOPIC)
    value = F.col("value").cast("string")
    return audit.agg(F.count(F.lit(1)).alias("messages_in"),
                     F.count_if(value.isNotNull() & value.rlike(AUDIT_RECORD_PATTERN))
                     .alias("records_out"))


def topic_window_counts(records: DataFrame, interval: str = BATCH) -> DataFrame:
    rows = records.filter(F.col("topic") == INPUT_TOPIC)
    grouped = rows.groupBy(F.window("timestamp", interval).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"))
    return grouped.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "messages")


def message_words(values: DataFrame, value: str = "value") -> DataFrame:
    """One row per word of each digit message; words are the non-empty pieces between separators."""
    pieces = F.split(F.col(value), MESSAGE_WORD_SEPARATOR)
    return (values.select(F.explode(pieces).alias("word"))
            .filter(F.col("word") != ""))


def word_counts(records: DataFrame) -> DataFrame:
    values = B.message_values(records.filter(F.col("topic") == INPUT_TOPIC))
    return count_by(message_words(values), ["word"], "n")


def denied_per_hour(records: DataFrame) -> DataFrame:
    """Denied audit commands per user and hour of record time, to surface accounts that probe for access."""
    recs = AU.audit_records(AU.audit_messages(records), keep=("timestamp",))
    return (recs.filter(F.col("allowed") == "false")
            .groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "user_name")
            .agg(F.count(F.lit(1)).alias("denied")))


def directory_usage(records: DataFrame) -> DataFrame:
    """Records, distinct users and latest use of every directory, those of its subdirectories included.

    A directory is the path up to a '/'. Records are first counted per user and directory that
    holds them directly, and only these counts are passed on to the directories above. A user is
    one row of a directory by then, so '/' gets as many rows as there are users, not records.
    """
    recs = AU.audit_records(AU.audit_messages(records), keep=("timestamp",))
    direct = (recs.filter(F.contains("src", F.lit("/")))
              .groupBy("user_name", F.regexp_extract("src", "(?s)^.*/", 0).alias("path"))
              .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last")))
    names = direct.select("user_name", "n", "last", F.split("path", "/").alias("names"))
    above = F.transform(F.sequence(F.lit(1), F.size("names") - 1),
                        lambda depth: F.concat(F.array_join(F.slice("names", 1, depth), "/"), F.lit("/")))
    return (names.select("user_name", "n", "last", F.explode(above).alias("directory"))
            .groupBy("directory", "user_name").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
            .groupBy("directory").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("users"),
                                      F.max("last").alias("last_used")))


def next_allowed(records: DataFrame) -> DataFrame:
    """Each denied audit record with the same user's next allowed one; a redelivered message counts once."""
    messages = AU.audit_messages(records).dropDuplicates(["partition", "offset"])
    recs = AU.audit_records(messages).filter(F.col("allowed").isin("true", "false"))
    followed = next_match(recs, "user_name", "timestamp", F.col("allowed") == "true", ["partition", "offset"],
                          ["command", "src"], WorkTables(records.sparkSession, "next-allowed"))
    return followed.filter(F.col("allowed") == "false").select(
        "partition", "offset", "timestamp", "user_name", "command", "src", F.col("next.timestamp").alias("next_timestamp"),
        F.col("next.command").alias("next_command"), F.col("next.src").alias("next_src"))


# ---------------------------------------------------------------- queries over stored tables

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_parsing(read_table(spark, tables_dir, "topic_records"))


def audit_matching_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.matching_messages(AU.audit_messages(_records(spark, tables_dir))).select(
        "partition", "offset", "value")


def audit_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.audit_records(AU.audit_messages(_records(spark, tables_dir)))


def command_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return command_counts(_records(spark, tables_dir))


def user_command_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_command_counts(_records(spark, tables_dir))


def denied_per_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return denied_per_hour(_records(spark, tables_dir))


def directory_usage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory_usage(_records(spark, tables_dir))


def next_allowed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_allowed(_records(spark, tables_dir))


def topic_window_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_window_counts(_records(spark, tables_dir))


def dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_positions(_records(spark, tables_dir))


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_AUDIT_RE = r"'allowed=(\S+)\s+user=(\S+)\s+cmd=(\S+)\s+src=(\S+)'"

_AUDIT_MESSAGES_SQL = """
  SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp",
         decode(value) AS value
  FROM topic_records WHERE topic = 'audit' AND value IS NOT NULL"""

AUDIT_MATCHING_MESSAGES_SQL = f"""
SELECT "partition", "offset", value FROM ({_AUDIT_MESSAGES_SQL})
WHERE regexp_matches(value, {_AUDIT_RE})"""

AUDIT_RECORDS_SQL = f"""
SELECT "partition", "offset", "timestamp", g.allowed AS allowed, g.user_name AS user_name,
       g.command AS command, g.src AS src
FROM (SELECT *, regexp_extract(value, {_AUDIT_RE}, ['allowed', 'user_name', 'command', 'src']) AS g
      FROM ({_AUDIT_MESSAGES_SQL}) WHERE regexp_matches(value, {_AUDIT_RE}))"""

COMMAND_COUNTS_SQL = f"""
SELECT command, count(*) AS invocation_count FROM ({AUDIT_RECORDS_SQL}) GROUP BY command"""

COMMAND_COUNTS_PER_BATCH_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 100000000) AS BIGINT) * 100000000) AS batch_start,
       command, count(*) AS invocation_count
FROM ({AUDIT_RECORDS_SQL}) GROUP BY 1, 2"""

USER_COMMAND_COUNTS_SQL = f"""
SELECT user_name, command, allowed, count(*) AS n FROM ({AUDIT_RECORDS_SQL}) GROUP BY 1, 2, 3"""

DENIED_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', CAST("timestamp" AS TIMESTAMP)) AS window_start, user_name, count(*) AS denied
FROM ({AUDIT_RECORDS_SQL}) WHERE allowed = 'false' GROUP BY 1, 2"""

DIRECTORY_USAGE_SQL = f"""
SELECT directory, count(*) AS records, count(DISTINCT user_name) AS users, max("timestamp") AS last_used
FROM (SELECT user_name, "timestamp",
             unnest(list_transform(range(1, len(string_split(src, '/'))),
                                   lambda i: array_to_string(string_split(src, '/')[1:i], '/') || '/')) AS directory
      FROM ({AUDIT_RECORDS_SQL}))
GROUP BY directory"""

NEXT_ALLOWED_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM ({AUDIT_RECORDS_SQL})),
pairs AS (SELECT d."partition", d."offset", d."timestamp", d.user_name, d.command, d.src,
                 a."timestamp" AS next_timestamp, a.command AS next_command, a.src AS next_src,
                 row_number() OVER (PARTITION BY d."partition", d."offset"
                                    ORDER BY a."timestamp", a."partition", a."offset") AS place
          FROM recs d LEFT JOIN recs a ON a.allowed = 'true' AND a.user_name = d.user_name AND a."timestamp" > d."timestamp"
          WHERE d.allowed = 'false')
SELECT * EXCLUDE (place) FROM pairs WHERE place = 1"""

MESSAGE_COUNTERS_SQL = f"""
SELECT count(*) AS messages_in,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_matches(decode(value), {_AUDIT_RE})) AS records_out
FROM topic_records WHERE topic = 'audit'"""

TOPIC_WINDOW_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(CAST("timestamp" AS TIMESTAMP)) / 100000000) AS BIGINT) * 100000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(CAST("timestamp" AS TIMESTAMP)) / 100000000) AS BIGINT) * 100000000)
         + INTERVAL 100 SECOND AS window_end,
       count(*) AS messages
FROM topic_records WHERE topic = 'input-topic' GROUP BY 1, 2"""

MESSAGE_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(decode(value), 'XXXX')) AS word
      FROM topic_records WHERE topic = 'input-topic' AND value IS NOT NULL)
WHERE word <> '' GROUP BY word"""

TOPIC_MESSAGES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset",
       CAST("timestamp" AS TIMESTAMP) AS "timestamp"
FROM topic_records WHERE topic IN ('audit', 'input-topic')"""

PARALLEL_TOPIC_VALUES_SQL = """
SELECT decode(value) AS value FROM topic_records WHERE topic = 'input-topic'"""

TOPIC_RECORDS_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       "timestampType"
FROM topic_records"""
