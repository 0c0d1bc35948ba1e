"""Stream jobs run to completion over stored tables, compared with the batch answers."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import topics as T
from quarry.session import fresh_dir
from quarry.sources import broker as B
from quarry.sources.tables import stream_table
from quarry.streaming import access as SA
from quarry.streaming import audit as SU
from quarry.streaming import topics as ST
from quarry.streaming.runner import run_available
from quarry.streaming.tables import write_batch
from tests.oracle import assert_same_rows

CASES = [
    (SU.command_counts_per_batch_query, T.COMMAND_COUNTS_PER_BATCH_SQL),
    (SU.message_counters_query, T.MESSAGE_COUNTERS_SQL),
    (SU.running_command_counts_query, T.COMMAND_COUNTS_SQL),
    (ST.word_counts_query, T.MESSAGE_WORD_COUNTS_SQL),
    (ST.topic_messages_query, T.TOPIC_MESSAGES_SQL),
    (ST.parallel_values_query, T.PARALLEL_TOPIC_VALUES_SQL),
    (ST.dedup_stream_query, T.TOPIC_RECORDS_DEDUP_SQL),
    (SA.access_report_query, SA.ACCESS_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


def test_users_per_hour_close_to_exact(spark, sf001):
    got = {r.window_start: r.users for r in SU.users_per_hour_query(spark, sf001).collect()}
    from quarry.operators import audit as AU
    recs = AU.audit_records(AU.audit_messages(T._records(spark, sf001)), keep=("timestamp",))
    exact = {r.s: r.users for r in recs.groupBy(F.window("timestamp", "1 hour").start.alias("s"))
             .agg(F.count_distinct("user_name").alias("users")).collect()}
    assert got.keys() == exact.keys()
    for key, users in exact.items():
        assert got[key] == users if users < 100 else abs(got[key] - users) <= 0.05 * users


def test_hosts_per_hour_close_to_exact(spark, sf001):
    got = {r.window_start: (r.requests, r.hosts) for r in SA.hosts_per_hour_query(spark, sf001).collect()}
    from quarry.plans import access as A
    recs = A._records(spark, sf001)
    exact = {r.s: (r.requests, r.hosts) for r in recs.groupBy(F.window("ts", "1 hour").start.alias("s"))
             .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts")).collect()}
    assert got.keys() == exact.keys()
    for key, (requests, hosts) in exact.items():
        assert got[key][0] == requests
        assert got[key][1] == hosts if hosts < 100 else abs(got[key][1] - hosts) <= 0.05 * hosts


def _split_by_time(spark, source, scratch, name):
    """Two parquet parts of a table, earlier and later half by a time column."""
    mid = source.select(F.percentile_approx(name, 0.5)).first()[0]
    first = os.path.join(scratch, "part1")
    second = os.path.join(scratch, "part2")
    source.filter(F.col(name) < mid).write.parquet(first)
    source.filter(F.col(name) >= mid).write.parquet(second)
    return first, second


def test_running_counts_survive_restart(spark, sf001, scratch):
    records = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
    first, second = _split_by_time(spark, records, os.path.join(scratch, "staged"), "timestamp")
    landing = os.path.join(scratch, "landing.parquet")
    os.makedirs(landing)
    work = fresh_dir(spark, "restart")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    os.rename(first, os.path.join(landing, "part1"))
    stream = stream_table(spark, scratch, "landing", B.BROKER_SCHEMA, max_files_per_trigger=1)
    run_available(SU.running_command_job(stream, out), checkpoint)
    partial = SU.running_command_counts(spark, out).count()
    assert partial > 0
    os.rename(second, os.path.join(landing, "part2"))
    stream = stream_table(spark, scratch, "landing", B.BROKER_SCHEMA, max_files_per_trigger=1)
    run_available(SU.running_command_job(stream, out), checkpoint)
    assert_same_rows(SU.running_command_counts(spark, out), T.COMMAND_COUNTS_SQL, sf001)


def test_audit_batches_survive_restart(spark, sf001, scratch):
    records = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
    first, second = _split_by_time(spark, records, os.path.join(scratch, "staged"), "timestamp")
    landing = os.path.join(scratch, "landing.parquet")
    os.makedirs(landing)
    work = fresh_dir(spark, "restart-audit")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for part in (first, second):
        os.rename(part, os.path.join(landing, os.path.basename(part)))
        stream = stream_table(spark, scratch, "landing", B.BROKER_SCHEMA, max_files_per_trigger=1)
        run_available(SU.audit_batch_job(stream, out), checkpoint)
    assert_same_rows(SU.batch_counts(spark, out), T.COMMAND_COUNTS_PER_BATCH_SQL, sf001)
    assert_same_rows(SU.total_counters(spark, out), T.MESSAGE_COUNTERS_SQL, sf001)


def test_access_stats_streams(spark, sf001):
    from quarry.plans import access as A
    work = fresh_dir(spark, "host-stats")
    run_available(SA.stats_by_host_job(SA._replay(spark, sf001), os.path.join(work, "host")),
                  os.path.join(work, "c1"))
    assert_same_rows(SA.stats_by_host(spark, os.path.join(work, "host")),
                     A.ACCESS_STATS_BY_HOST_SQL, sf001)
    run_available(SA.stats_by_key_job(SA._replay(spark, sf001), os.path.join(work, "endpoint"),
                                      ("endpoint",)), os.path.join(work, "c3"))
    assert_same_rows(SA.stats_by_key(spark, os.path.join(work, "endpoint"), ("endpoint",)),
                     A.ACCESS_STATS_BY_ENDPOINT_SQL, sf001)
    run_available(SA.stats_by_key_job(SA._replay(spark, sf001), os.path.join(work, "status"),
                                      ("status",)), os.path.join(work, "c4"))
    assert_same_rows(SA.stats_by_key(spark, os.path.join(work, "status"), ("status",), ("INT",)),
                     A.ACCESS_STATS_BY_STATUS_SQL, sf001)
    run_available(SA.stats_overall_job(SA._replay(spark, sf001), os.path.join(work, "all")),
                  os.path.join(work, "c2"))
    assert_same_rows(SA.stats_overall(spark, os.path.join(work, "all")),
                     A.ACCESS_STATS_OVERALL_SQL, sf001)


def test_access_report_survives_restart(spark, sf001, scratch):
    lines = spark.read.parquet(os.path.join(sf001, "access_lines.parquet"))
    staged = os.path.join(scratch, "staged")
    lines.repartitionByRange(6, "arrived_at").write.parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.startswith("part-"))
    landing = os.path.join(scratch, "access.parquet")
    os.makedirs(landing)
    work = fresh_dir(spark, "report-restart")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for group in (parts[:3], parts[3:]):
        for name in group:
            os.rename(os.path.join(staged, name), os.path.join(landing, name))
        stream = stream_table(spark, scratch, "access", SA.LINES_SCHEMA, max_files_per_trigger=1)
        run_available(SA.access_report_job(stream, out), checkpoint)
    assert len(os.listdir(os.path.join(out.replace("file:", ""), "report"))) == 4  # two of each run
    assert_same_rows(SA.access_report(spark, out), SA.ACCESS_REPORT_SQL, sf001)
    rejects = spark.read.parquet(os.path.join(out, "rejects")).drop("batch_id")
    from quarry.plans import access as A
    assert_same_rows(rejects.select("value", "arrived_at"), A.ACCESS_REJECTS_SQL, sf001)


def test_watermark_drops_lines_behind_it(spark, scratch):
    # made-up access lines, one list per 100-second arrival interval
    import datetime as dt

    from quarry.plans import access as A
    line = '10.0.0.1 - - [01/Jan/2024:{} +0000] "GET /a HTTP/1.1" 200 1'
    batches = [["01:00:00"], ["00:00:00", "01:00:30", "00:48:00"], ["00:50:10", "02:00:00"], ["01:45:00", "01:59:00"]]
    start = dt.datetime(2024, 1, 1, 3, 0, tzinfo=dt.timezone.utc)
    landing = os.path.join(scratch, "late.parquet")
    for i, times in enumerate(batches):
        rows = [(line.format(t), start + dt.timedelta(seconds=100 * i)) for t in times]
        spark.createDataFrame(rows, SA.LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
        os.utime(next(e.path for e in os.scandir(os.path.join(landing, f"b{i}")) if e.name.endswith(".parquet")),
                 (1_700_000_000 + i, 1_700_000_000 + i))
    out = os.path.join(scratch, "out")
    stream = stream_table(spark, scratch, "late", SA.LINES_SCHEMA, max_files_per_trigger=1)
    run_available(SA.watermarked_window_counts_job(stream, out), os.path.join(scratch, "checkpoint"))
    lines = spark.read.parquet(*[os.path.join(landing, f"b{i}") for i in range(len(batches))])
    got = {r.window_start: r.requests for r in SA.watermarked_window_counts(spark, out).collect()}
    assert got == {r.window_start: r.requests for r in A.late_dropped_window_counts(lines).collect()}
    assert SA.watermarked_drop_counts(spark, out).first() == A.late_drop_summary(lines).first() == (5, 3)


def test_keyed_table_over_many_batches(spark, scratch):
    from quarry.streaming.tables import current_rows, upsert_writer
    out, schema = os.path.join(scratch, "totals"), "word STRING, n BIGINT"
    write = upsert_writer(out, ["word"])
    for i in range(6):
        write(spark.createDataFrame([("a", i), (None, 10 * i), (f"only {i}", 1)], schema), i)
        versions = [name for version in os.listdir(out) for name in os.listdir(os.path.join(out, version)) if "=" in name]
        assert max(Counter(versions).values()) <= 2
    want = {("a", 5), (None, 50), *((f"only {i}", 1) for i in range(6))}
    rows = lambda: [tuple(r) for r in current_rows(spark, out, schema).collect()]
    assert len(rows()) == len(want) and set(rows()) == want
    # another run replays the last batch
    upsert_writer(out, ["word"])(spark.createDataFrame([("a", 5), (None, 50), ("only 5", 1)], schema), 5)
    assert len(rows()) == len(want) and set(rows()) == want


def test_a_batch_rewrites_only_the_buckets_it_changes(spark, scratch):
    from quarry.streaming.tables import VersionedTable
    table, schema = VersionedTable(scratch), "word STRING, n INT"
    table.upsert(spark.createDataFrame([(str(i), i) for i in range(300)], schema), ["word"], 0)
    table.upsert(spark.createDataFrame([("7", -1), ("new", 2)], schema), ["word"], 1)
    first, second = sorted(os.listdir(scratch))
    changed = [len([n for n in os.listdir(os.path.join(scratch, v)) if "=" in n]) for v in (first, second)]
    assert changed[0] == 16 and changed[1] <= 2
    assert {tuple(r) for r in table.read(spark, schema).collect()} == (
        {(str(i), i) for i in range(300) if i != 7} | {("7", -1), ("new", 2)})


def test_published_records_survive_restart(spark, sf001, scratch):
    from quarry.streaming import publishing as P
    records = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
    first, second = _split_by_time(spark, records, os.path.join(scratch, "staged"), "timestamp")
    landing = os.path.join(scratch, "landing.parquet")
    os.makedirs(landing)
    out, counts, checkpoint = (os.path.join(scratch, name) for name in ("out", "counts", "checkpoint"))
    for part in (first, second):
        os.rename(part, os.path.join(landing, os.path.basename(part)))
        stream = stream_table(spark, scratch, "landing", B.BROKER_SCHEMA, max_files_per_trigger=1)
        run_available(P.publish_records_job(stream, P.to_folder(out), counts), checkpoint)
    n = assert_same_rows(P.published(spark, out), P.PUBLISHED_RECORDS_SQL, sf001)
    stored = spark.read.parquet(counts).agg(F.sum("messages_in"), F.sum("records_out")).first()
    assert stored[1] == n < stored[0]


def test_dedup_holds_across_restart(spark, sf001, scratch):
    records = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
    landing = os.path.join(scratch, "redelivered.parquet")
    work = fresh_dir(spark, "dedup-restart")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    # the second delivery repeats a slice of records already seen before the restart
    deliveries = (records, records.filter(F.col("offset") % 7 == 0))
    for i, part in enumerate(deliveries):
        part.write.parquet(os.path.join(landing, f"delivery{i}"))
        stream = stream_table(spark, scratch, "redelivered", B.BROKER_SCHEMA)
        run_available(ST.dedup_job(stream, out), checkpoint)
    assert_same_rows(spark.read.parquet(out), T.TOPIC_RECORDS_DEDUP_SQL, sf001)


def test_window_count_streams_match_batch(spark, sf001):
    from quarry.plans import access as A
    from quarry.streaming import windows as W
    assert_same_rows(W.arrival_window_counts_stream(spark, sf001), A.ARRIVAL_WINDOW_COUNTS_SQL, sf001)
    assert_same_rows(W.topic_window_counts_stream(spark, sf001), T.TOPIC_WINDOW_COUNTS_SQL, sf001)


def test_replayed_batch_replaces_its_output(spark, sf001, scratch):
    lines = spark.read.parquet(os.path.join(sf001, "access_lines.parquet"))
    landing = os.path.join(scratch, "replay.parquet")
    lines.repartitionByRange(2, "arrived_at").write.parquet(landing)
    out = os.path.join(scratch, "out")
    checkpoint = os.path.join(scratch, "checkpoint")
    stream = stream_table(spark, scratch, "replay", SA.LINES_SCHEMA, max_files_per_trigger=1)
    run_available(SA.access_report_job(stream, out), checkpoint)
    commits = sorted(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    assert len(commits) >= 2
    # as after a failure between writing the last batch's results and committing it
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(os.path.join(checkpoint, "commits", name)):
            os.remove(os.path.join(checkpoint, "commits", name))
    stream = stream_table(spark, scratch, "replay", SA.LINES_SCHEMA, max_files_per_trigger=1)
    run_available(SA.access_report_job(stream, out), checkpoint)
    assert os.path.exists(os.path.join(checkpoint, "commits", str(commits[-1])))
    assert_same_rows(SA.access_report(spark, out), SA.ACCESS_REPORT_SQL, sf001)


def test_the_report_keeps_little_of_a_batch(spark, scratch, monkeypatch):
    # made-up access lines with long, differing paths, and one line that is no record
    line = F.concat(F.lit('10.0.0.1 - - [01/Jan/2024:01:00:00 +0000] "GET /'), *[F.sha2(F.concat("id", F.lit(str(i))), 512) for i in range(4)],
                    F.lit(' HTTP/1.1" 200 7'))
    lines = spark.range(5000).select(F.when(F.col("id") == 9, "no record").otherwise(line).alias("value"),
                                     F.timestamp_seconds(F.col("id")).alias("arrived_at"))
    lines.write.parquet(os.path.join(scratch, "long.parquet"))
    kept = []

    def write_and_measure(batch, folder, batch_id):
        write_batch(batch, folder, batch_id)
        kept.append(sum(info.memSize() + info.diskSize() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()))

    spark.catalog.clearCache()
    monkeypatch.setattr(SA, "write_batch", write_and_measure)
    out = os.path.join(scratch, "out")
    run_available(SA.access_report_job(stream_table(spark, scratch, "long", SA.LINES_SCHEMA), out), os.path.join(scratch, "checkpoint"))
    assert 0 < max(kept) < 5000 * 100  # a line has over 500 characters
    assert [r.value for r in spark.read.parquet(os.path.join(out, "rejects")).collect()] == ["no record"]
    assert {(r.scope, r.requests, r.total_bytes) for r in SA.access_report(spark, out).collect()} == {("total", 4999, 34993), ("window", 4999, 34993)}
