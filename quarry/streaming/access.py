"""Access-log stream jobs: the combined report, all-time totals and hourly host estimates.

``access_report_job`` parses each micro-batch once, stores its rejected lines and merges its
statistics (count, sized count, sum, minimum and maximum, overall and per 100-second window
of event time) into the report of the batches before. The all-time row and the window rows
therefore always describe the same input, and late lines still count in their window. The
module also keeps all-time statistics per key, hourly distinct-host estimates, and window
counts that leave out lines behind a watermark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import access_log as L
from quarry.session import fresh_dir
from quarry.sources.tables import stream_table
from quarry.streaming.runner import run_available
from quarry.streaming.tables import VersionedTable, current_rows, upsert_writer, write_batch

LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True),
                             T.StructField("arrived_at", T.TimestampType(), True)])
STATS_SCHEMA = "requests BIGINT, sized BIGINT, total_bytes BIGINT, min_bytes BIGINT, max_bytes BIGINT"
REPORT_SCHEMA = f"scope STRING, window_start TIMESTAMP, window_end TIMESTAMP, {STATS_SCHEMA}, avg_bytes DOUBLE"
LATENESS_SCHEMA = "window_start TIMESTAMP, requests BIGINT, dropped BIGINT, latest TIMESTAMP"


def _partials(records: DataFrame, keys) -> DataFrame:
    return records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"), F.count("bytes").alias("sized"),
        F.sum("bytes").alias("total_bytes"), F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"))


def _merged(partials: DataFrame, keys) -> DataFrame:
    """Final statistics from partial ones, including the average size."""
    total, sized = F.sum("total_bytes"), F.sum("sized")
    return partials.groupBy(*keys).agg(
        F.sum("requests").alias("requests"), sized.alias("sized"), total.alias("total_bytes"),
        F.min("min_bytes").alias("min_bytes"), F.max("max_bytes").alias("max_bytes"),
        F.when(sized > 0, total / sized).alias("avg_bytes"))


def access_report_job(lines: DataFrame, out: str):
    """The whole access-log report job over a stream of ``value, arrived_at`` lines.

    Rejected lines go to ``out/rejects``; ``access_report`` reads the current report. A parsed
    batch is kept for both, of its records only what the statistics need.
    """
    report = VersionedTable(os.path.join(out, "report"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        line = F.struct(*batch.columns)
        parsed = L.with_record(batch).select(
            F.when(F.col("record").isNull(), line).alias("reject"), F.col("record.ts"), F.col("record.bytes")).persist()
        try:
            write_batch(parsed.filter(F.col("reject").isNotNull()).select("reject.*"), os.path.join(out, "rejects"), batch_id)
            records = parsed.filter(F.col("reject").isNull()).select("ts", "bytes")
            windows = L.flatten_window(_partials(records, [L.windowed(records, "100 seconds")]))
            scopes = F.expr("array(struct('window' AS scope, window_start, window_end), struct('total' AS scope, "
                            "CAST(NULL AS TIMESTAMP) AS window_start, CAST(NULL AS TIMESTAMP) AS window_end))")
            both = windows.select(F.inline(scopes), *windows.columns[2:])
            keys = ["scope", "window_start", "window_end"]
            report.merge(_merged(both, keys), keys, batch_id,
                         lambda stored, fresh: _merged(stored.unionByName(fresh), keys))
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(per_batch)


def access_report(spark: SparkSession, out: str) -> DataFrame:
    """The report: one 'total' row and one 'window' row per window holding a record."""
    return current_rows(spark, os.path.join(out, "report"), REPORT_SCHEMA)


def stats_by_key_job(lines: DataFrame, out: str, keys=("host",)):
    """All-time statistics per key as streaming state, upserted after every batch."""
    records = L.access_records(lines)
    return (_partials(records, list(keys)).writeStream.outputMode("update")
            .foreachBatch(upsert_writer(out, list(keys))))


def _with_average(stats: DataFrame) -> DataFrame:
    return stats.withColumn("avg_bytes", F.when(F.col("sized") > 0, F.col("total_bytes") / F.col("sized")))


def stats_by_key(spark: SparkSession, out: str, keys=("host",), key_types=("STRING",)) -> DataFrame:
    """The current per-key statistics, with the average size."""
    key_schema = ", ".join(f"{k} {t}" for k, t in zip(keys, key_types))
    return _with_average(current_rows(spark, out, f"{key_schema}, {STATS_SCHEMA}"))


def stats_by_host_job(lines: DataFrame, out: str):
    """All-time statistics per host as streaming state, upserted after every batch."""
    return stats_by_key_job(lines, out, ("host",))


def stats_by_host(spark: SparkSession, out: str) -> DataFrame:
    return stats_by_key(spark, out, ("host",), ("STRING",))


def stats_overall_job(lines: DataFrame, out: str):
    """All-time statistics over every record as streaming state (complete output)."""
    return (_partials(L.access_records(lines), []).writeStream.outputMode("complete")
            .foreachBatch(VersionedTable(out).replace))


def stats_overall(spark: SparkSession, out: str) -> DataFrame:
    return _with_average(current_rows(spark, out, STATS_SCHEMA))


def hosts_per_hour_job(lines: DataFrame, out: str, lg_k: int = 14):
    """Requests and estimated distinct hosts per hour of event time, upserted per batch."""
    records = L.access_records(lines)
    hourly = records.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k)).alias("hosts"))
    return (hourly.select(F.col("w.start").alias("window_start"), "requests", "hosts")
            .writeStream.outputMode("update").foreachBatch(upsert_writer(out, ["window_start"])))


def hosts_per_hour(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, "window_start TIMESTAMP, requests BIGINT, hosts BIGINT")


def with_arrival_time(lines: DataFrame, value: str = "value") -> DataFrame:
    """Stamp each line of a live stream with its arrival time (its micro-batch's time)."""
    return lines.select(F.col(value).alias("value"), F.current_timestamp().alias("arrived_at"))


def watermarked_window_counts_job(lines: DataFrame, out: str, delay_seconds: int = 600,
                                  length: str = "100 seconds"):
    """Event-time window counts without the records that arrive after their window has closed.

    A batch's watermark is the largest event time among the records of all earlier batches
    minus ``delay_seconds``; records of windows that end at or before it are dropped and
    counted. Spark's own watermark reaches late rows one batch later, so the watermark is
    kept in the stored table here.
    """
    table = VersionedTable(out)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = table.read(batch.sparkSession, LATENESS_SCHEMA, before=batch_id)
        latest = before.agg(F.max(F.unix_micros("latest"))).first()[0]
        arrived = L.access_records(batch).groupBy(F.window("ts", length).alias("w")).agg(
            F.count(F.lit(1)).alias("n"), F.max("ts").alias("latest"))
        late = F.lit(False) if latest is None else (
            F.unix_micros("w.end") <= F.lit(latest - delay_seconds * 1_000_000))
        counts = arrived.select(F.col("w.start").alias("window_start"), F.when(late, 0).otherwise(F.col("n")).alias("requests"),
                                F.when(late, F.col("n")).otherwise(0).alias("dropped"), "latest")
        table.replace(before.unionByName(counts).groupBy("window_start").agg(
            F.sum("requests").alias("requests"), F.sum("dropped").alias("dropped"),
            F.max("latest").alias("latest")), batch_id)

    return lines.writeStream.foreachBatch(per_batch)


def watermarked_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Kept records per window."""
    stored = current_rows(spark, out, LATENESS_SCHEMA)
    return stored.filter("requests > 0").select("window_start", "requests")


def watermarked_drop_counts(spark: SparkSession, out: str) -> DataFrame:
    """How many records the watermark has kept and dropped so far."""
    return current_rows(spark, out, LATENESS_SCHEMA).agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("kept"),
        F.coalesce(F.sum("dropped"), F.lit(0)).alias("dropped"))


# ---------------------------------------------------------------- runs over stored lines

def _replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "access_lines", LINES_SCHEMA)


def access_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "access-report")
    out = os.path.join(work, "out")
    run_available(access_report_job(_replay(spark, tables_dir), out), os.path.join(work, "checkpoint"))
    return access_report(spark, out)


def hosts_per_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "hosts-per-hour")
    out = os.path.join(work, "out")
    run_available(hosts_per_hour_job(_replay(spark, tables_dir), out), os.path.join(work, "checkpoint"))
    return hosts_per_hour(spark, out)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

def _report_sql() -> str:
    from quarry.plans.access import ACCESS_RECORDS_SQL, ACCESS_STATS_WINDOWED_SQL, _STATS_SQL
    return f"""
SELECT 'total' AS scope, CAST(NULL AS TIMESTAMP) AS window_start, CAST(NULL AS TIMESTAMP) AS window_end,
       {_STATS_SQL}
FROM ({ACCESS_RECORDS_SQL})
UNION ALL
SELECT 'window', * FROM ({ACCESS_STATS_WINDOWED_SQL})"""


ACCESS_REPORT_SQL = _report_sql()


# ---------------------------------------------------------------- the command-line job

def main(argv: list[str] | None = None) -> None:
    import argparse

    parser = argparse.ArgumentParser(description="All-time and per-window access-log report")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="folder receiving access-log text files")
    source.add_argument("--socket", help="host:port sending access-log lines")
    parser.add_argument("--out", required=True, help="result folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--interval", default="100 seconds")
    args = parser.parse_args(argv)
    from quarry.session import build_session
    from quarry.sources.broker import socket_stream
    from quarry.streaming.folder import folder_lines
    from quarry.streaming.runner import run_stream
    # a stream keeps its shuffle partition count for life (one state store each)
    spark = build_session("access-report", conf={"spark.sql.shuffle.partitions": "200"})
    if args.folder:
        lines = with_arrival_time(folder_lines(spark, args.folder))
    else:
        host, port = args.socket.rsplit(":", 1)
        lines = socket_stream(spark, host, int(port))
    run_stream(access_report_job(lines, args.out), args.checkpoint, args.interval).awaitTermination()


if __name__ == "__main__":
    main()
