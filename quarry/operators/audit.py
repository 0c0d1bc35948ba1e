"""Audit messages: find the first audit record in each message and take its four fields.

A message matches when the case-sensitive audit pattern occurs anywhere in it; its
record is the first occurrence. The pattern is matched once per message: the matched
text is ``allowed=A<ws>user=U<ws>cmd=C<ws>src=S`` with A, U, C and S free of white
space, so splitting it on white space yields the four fields after their fixed labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.patterns import AUDIT_RECORD_PATTERN

AUDIT_TOPIC = "audit"
_LABEL_LENGTHS = {"allowed": len("allowed="), "user_name": len("user="),
                  "command": len("cmd="), "src": len("src=")}


def audit_messages(records: DataFrame) -> DataFrame:
    """Broker records of the audit topic with a value, decoded as UTF-8 text."""
    return (records.filter((F.col("topic") == AUDIT_TOPIC) & F.col("value").isNotNull())
            .select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value")))


def first_match(value: Column) -> Column:
    """The text of the first audit record in a message ('' when there is none)."""
    return F.regexp_extract(value, AUDIT_RECORD_PATTERN, 0)


def matches(value: Column) -> Column:
    return first_match(value) != ""


def record_fields(matched: Column) -> list[Column]:
    """allowed, user_name, command and src from the matched record text."""
    parts = F.split(matched, r"\s+", 4)
    return [F.substr(F.get(parts, i), F.lit(length + 1)).alias(name)
            for i, (name, length) in enumerate(_LABEL_LENGTHS.items())]


def audit_records(messages: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """One record per matching message, with the ``keep`` columns of its message.

    Records are emitted by a generator (one row per match, none otherwise) over a
    projection holding the match, so the pattern runs once per message.
    """
    matched = messages.select(*keep, first_match(F.col("value")).alias("_match"))
    row = F.struct(*[F.col(k) for k in keep], *record_fields(F.col("_match")))
    return matched.select(F.inline(F.when(F.col("_match") != "", F.array(row))))


def matching_messages(messages: DataFrame) -> DataFrame:
    """The messages that contain an audit record."""
    return messages.filter(F.col("value").rlike(AUDIT_RECORD_PATTERN))
