"""Web access log lines (Common Log Format) to typed records, and their statistics.

A line is a record when it matches the Common Log Format prefix from its first
character and its bracketed time is a valid ``dd/MMM/yyyy:HH:mm:ss Z`` time; anything
may follow (the combined format's referrer and agent). Other lines are rejects and are
kept aside unchanged. Text fields are kept exactly as written.

The line is matched and rewritten in one pass: eight of the nine fields cannot contain
a space, so the rewrite lists them first, space-separated, and puts the time text
(which may contain spaces) last, where a split with a limit keeps it whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.patterns import ACCESS_LINE_PATTERN, ACCESS_TIME_FORMAT

RECORD_FIELDS = ("host", "ident", "user_name", "ts", "method", "endpoint", "protocol",
                 "status", "bytes")
_REWRITE_PATTERN = "(?s)" + ACCESS_LINE_PATTERN + ".*"
_REWRITE = "$1 $2 $3 $5 $6 $7 $8 $9 $4"


def _parsed(lines: DataFrame, value: str) -> DataFrame:
    """Input columns plus ``_matched``, ``_parts`` (the nine field texts) and ``_ts``.

    Each step is its own projection so that the regular expression runs once per line:
    a matching line is rewritten (and always gets shorter, as the brackets and quotes
    are dropped), a line that does not match comes back unchanged.
    """
    rewritten = lines.select("*", F.regexp_replace(F.col(value), _REWRITE_PATTERN, _REWRITE)
                             .alias("_rewritten"))
    split = rewritten.select(
        *lines.columns,
        (F.col("_rewritten") != F.col(value)).alias("_matched"),
        F.split("_rewritten", " ", 9).alias("_parts"))
    return split.select("*", F.try_to_timestamp(F.get("_parts", 8), F.lit(ACCESS_TIME_FORMAT))
                        .alias("_ts"))


def _is_record() -> Column:
    return F.col("_matched") & F.col("_ts").isNotNull()


def _record_fields() -> list[Column]:
    parts = F.col("_parts")
    size = F.get(parts, 7)
    return [F.get(parts, 0).alias("host"),
            F.get(parts, 1).alias("ident"),
            F.get(parts, 2).alias("user_name"),
            F.col("_ts").alias("ts"),
            F.get(parts, 3).alias("method"),
            F.get(parts, 4).alias("endpoint"),
            F.get(parts, 5).alias("protocol"),
            F.get(parts, 6).cast("int").alias("status"),
            F.when(size != "-", size.try_cast("bigint")).alias("bytes")]


def with_record(lines: DataFrame, value: str = "value") -> DataFrame:
    """All input columns plus ``record`` (NULL when the line is a reject)."""
    parsed = _parsed(lines, value)
    return parsed.select(*lines.columns,
                         F.when(_is_record(), F.struct(*_record_fields())).alias("record"))


def access_records(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The nine record fields of every parsable line (plus any ``keep`` columns).

    Records are emitted by a generator (one row for a record, none for a reject), so
    the optimizer has no filter to push below the parsing and evaluate twice.
    """
    parsed = _parsed(lines, value)
    row = F.struct(*_record_fields(), *[F.col(k) for k in keep])
    return parsed.select(F.inline(F.when(_is_record(), F.array(row))))


def access_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that are not records, with all their columns unchanged."""
    parsed = _parsed(lines, value)
    row = F.struct(*[F.col(c) for c in lines.columns])
    return parsed.select(F.inline(F.when(~_is_record() | _is_record().isNull(), F.array(row))))


def byte_stats() -> list[Column]:
    """Request count and response size statistics, as aggregate columns."""
    sized = F.count("bytes")
    total = F.sum("bytes")
    return [F.count(F.lit(1)).alias("requests"),
            sized.alias("sized"),
            total.alias("total_bytes"),
            F.min("bytes").alias("min_bytes"),
            F.max("bytes").alias("max_bytes"),
            F.when(sized > 0, total / sized).alias("avg_bytes")]


def stats_by(records: DataFrame, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Statistics overall (no keys) or per key."""
    if not keys:
        return records.agg(*byte_stats())
    return records.groupBy(*keys).agg(*byte_stats())


def windowed(records: DataFrame, length: str, slide: str | None = None, ts: str = "ts") -> Column:
    """The epoch-aligned, half-open time window of each record (sliding with ``slide``)."""
    if slide is None or slide == length:
        return F.window(ts, length).alias("window")
    return F.window(ts, length, slide).alias("window")


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *rest)
