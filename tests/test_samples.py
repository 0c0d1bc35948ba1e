"""Small hand-built inputs with odd rows, run through the command-line jobs and operators."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import adjacency as A
from quarry.plans import links as L
from quarry.plans import visits as V
from quarry.session import fresh_dir
from quarry.sources import broker as B
from quarry.sources.files import csv_scan
from quarry.streaming import audit as SU
from quarry.streaming.runner import run_available

# Made-up visitor log: blanks, an empty quoted field, a lower-case copy, quoted commas
# and doubled quotes.
VISITS_CSV = '''NAMELAST,NAMEFIRST,NAMEMID,visitee_namelast,visitee_namefirst,note
ALDER,KIM,A,STONE,PAT,tour
ALDER,KIM,A,STONE,PAT,"lunch, late"
ALDER,KIM,A,REED,SAM,
BIRCH,LEE,,STONE,PAT,
BIRCH,LEE,"",REED,SAM,
alder,kim,a,STONE,PAT,
"CEDAR, JR","JO ""J""",,OFFICE,,
'''


def _read_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as handle:
                lines.extend(handle.read().splitlines())
    return lines


def test_visit_job_writes_ranked_text(spark, scratch):
    src = os.path.join(scratch, "visits.csv")
    with open(src, "w", encoding="utf-8") as handle:
        handle.write(VISITS_CSV)
    out = os.path.join(scratch, "out")
    V.run_visit_job(spark, src, out)
    assert _read_lines(os.path.join(out, "visitors")) == [
        "([ALDER,KIM,A],3)", "([BIRCH,LEE,],2)", '([CEDAR, JR,JO "J",],1)', "([alder,kim,a],1)"]
    assert _read_lines(os.path.join(out, "visitees")) == [
        "([PAT,STONE],4)", "([SAM,REED],2)", "([,OFFICE],1)"]
    pairs = _read_lines(os.path.join(out, "pairs"))
    assert pairs[0] == "([ALDER,KIM,A,PAT,STONE],2)" and len(pairs) == 6
    with pytest.raises(Exception):
        V.run_visit_job(spark, src, out)


def test_single_line_logs_are_read_by_many_tasks(spark, scratch):
    src = os.path.join(scratch, "visits.csv")
    with open(src, "w", encoding="utf-8") as handle:
        handle.write(VISITS_CSV)
    largest = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        assert csv_scan(spark, src).rdd.getNumPartitions() == 1
        assert csv_scan(spark, src, multiline=False).rdd.getNumPartitions() > 3
        split = V.run_visit_job(spark, src, os.path.join(scratch, "split"), multiline=False)
        whole = V.run_visit_job(spark, src, os.path.join(scratch, "whole"))
        assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", largest)


def test_rankings_with_k_above_key_count_and_empty_input(spark):
    visits = spark.createDataFrame([("A", None, "", "X", "Y")], ",".join(
        f"{c} string" for c in V.PAIR_KEY))
    ranked = V.visit_rankings(visits, k=10).collect()
    assert len(ranked) == 3 and all(r.n == 1 and r.rank == 1 for r in ranked)
    empty = visits.limit(0)
    assert V.visit_rankings(empty).count() == 0
    assert V.distinct_counts(empty).first().visit_rows == 0


def test_pair_counts_sum_to_rows_and_bound_visitors(spark, sf0001):
    visits = spark.read.parquet(os.path.join(sf0001, "visit_records.parquet"))
    pairs = V.pair_counts(visits)
    assert pairs.agg(F.sum("n")).first()[0] == visits.count()
    visitors = V.visitor_counts(visits).withColumnRenamed("n", "v")
    joined = pairs.join(visitors, list(V.VISITOR_KEY))
    assert joined.filter(F.col("n") > F.col("v")).count() == 0


# Made-up adjacency listing: a repeated target, an untitled target, a self-link, an
# empty list, a junk line, leading zeros, a tab, a non-numeric token and a second colon.
LINKS = ["0: 1 2", "1: 2  2 9", "3: 3", "4:", "junk", "", "-5: 3", "abc: 1",
         "003:\t1 12a :5"]
TITLES = ["Ant", "Bee", "Cat", "Dog", "Eel", "Fox"]


def test_adjacency_parsing(spark):
    lines = spark.createDataFrame([(v,) for v in LINKS], "value string")
    parsed = {(r.page_id, tuple(r.outlinks)) for r in A.parse_adjacency(lines).collect()}
    assert parsed == {(0, (1, 2)), (1, (2, 2, 9)), (3, (3,)), (4, ()), (3, (1,))}
    rejects = sorted(r.value for r in A.adjacency_rejects(lines).collect())
    assert rejects == sorted(["junk", "", "-5: 3", "abc: 1"])
    fields = A.adjacency_fields(lines).collect()
    assert fields[8].page_id == "003" and fields[8].outlinks_page_id == "1 12a"
    assert fields[4].page_id == "junk" and fields[4].outlinks_page_id is None


def test_link_job_on_text_listings(spark, scratch):
    titles = os.path.join(scratch, "titles.txt")
    links = os.path.join(scratch, "links.txt")
    with open(titles, "w") as handle:
        handle.write("\n".join(TITLES) + "\n")
    with open(links, "w") as handle:
        handle.write("\n".join(LINKS[:5]) + "\n")
    report = L.run_link_job(spark, titles, links, os.path.join(scratch, "out"))
    got = {(r.kind, r.page_id) for r in report.collect()}
    assert got == {("no_outlinks", 2), ("no_outlinks", 5),
                   ("no_inlinks", 0), ("no_inlinks", 4), ("no_inlinks", 5)}
    assert sorted(_read_lines(os.path.join(scratch, "out", "no_outlinks"))) == ["[2]", "[5]"]
    assert _read_lines(os.path.join(scratch, "out", "rejects")) == ["junk"]
    shifted = L.run_link_job(spark, titles, links, os.path.join(scratch, "out1"), start=1)
    got = {(r.kind, r.page_id) for r in shifted.collect()}
    assert got == {("no_outlinks", 2), ("no_outlinks", 5), ("no_outlinks", 6),
                   ("no_inlinks", 4), ("no_inlinks", 5), ("no_inlinks", 6)}
    ids = spark.range(6).select(F.col("id").alias("page_id"))
    adjacency = A.parse_adjacency(spark.read.text(links))
    edges = A.link_edges(adjacency)
    assert sorted(r.page_id for r in L.dead_end_pages(ids, edges).collect()) == [2, 4, 5]
    with_empty = L.pages_no_outlinks(ids, adjacency, include_empty=True)
    assert sorted(r.page_id for r in with_empty.collect()) == [2, 4, 5]
    with pytest.raises(L.MalformedLinesError):
        L.run_link_job(spark, titles, links, os.path.join(scratch, "strict"), strict=True)
    assert not os.path.exists(os.path.join(scratch, "strict"))


def test_text_numbering_across_files(spark, scratch):
    folder = os.path.join(scratch, "titles")
    os.makedirs(folder)
    expected = []
    for part in range(3):
        names = [f"title-{part}-{i}" for i in range(1000 * (part + 1))]
        expected.extend(names)
        with open(os.path.join(folder, f"part-{part}.txt"), "w") as handle:
            handle.write("\n".join(names) + "\n")
    from quarry.operators.numbering import number_text_lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {r.page_id: r.title for r in number_text_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == dict(enumerate(expected))


# Made-up audit messages in two 100-second intervals, with a heartbeat and a line
# holding two records (only the first one counts).
AUDIT_BATCHES = [
    ["INFO audit: allowed=true user=u1 cmd=open src=/a",
     "INFO audit: allowed=false user=u2 cmd=delete src=/b",
     "heartbeat",
     "INFO audit: allowed=true user=u1 cmd=open src=/c"],
    ["allowed=true user=u3 cmd=open src=/d allowed=true user=u3 cmd=rename src=/e"],
]


def _audit_rows(batch_no, start_offset):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=100 * batch_no)
    return [(None, text.encode(), "audit", 0, start_offset + i, base, 0)
            for i, text in enumerate(AUDIT_BATCHES[batch_no])]


def test_audit_stream_batches_counters_and_restart(spark, scratch):
    landing = os.path.join(scratch, "audit.parquet")
    work = fresh_dir(spark, "audit-sample")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    running = os.path.join(work, "running")
    offset = 0
    for batch_no in range(2):
        rows = _audit_rows(batch_no, offset)
        offset += len(rows)
        spark.createDataFrame(rows, B.BROKER_SCHEMA).coalesce(1).write.parquet(
            os.path.join(landing, f"batch{batch_no}"))
        from quarry.sources.tables import stream_table
        stream = stream_table(spark, scratch, "audit", B.BROKER_SCHEMA)
        run_available(SU.audit_batch_job(stream, out), checkpoint)
        stream = stream_table(spark, scratch, "audit", B.BROKER_SCHEMA)
        run_available(SU.running_command_job(stream, running), os.path.join(work, "ck2"))
    per_batch = {(r.batch_start.second + 60 * r.batch_start.minute, r.command): r.invocation_count
                 for r in SU.batch_counts(spark, out).collect()}
    assert per_batch == {(0, "open"): 2, (0, "delete"): 1, (100, "open"): 1}
    totals = {r.command: r.invocation_count for r in SU.running_command_counts(spark, running).collect()}
    assert totals == {"open": 3, "delete": 1}
    counters = SU.total_counters(spark, out).first()
    assert (counters.messages_in, counters.records_out) == (5, 4)


def test_lines_to_table_reads_fields_by_position(spark):
    lines = spark.createDataFrame([("a b c",), ("d",), ("",)], "value string")
    rows = [tuple(r) for r in A.lines_to_table(lines, ["x", "y"], " ").collect()]
    assert rows == [("a", "b"), ("d", None), ("", None)]


def test_parquet_numbering_across_files(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from quarry.operators.numbering import number_parquet_rows
    folder = os.path.join(scratch, "titles.parquet")
    os.makedirs(folder)
    expected = []
    # three files with several row groups each; names sort in listing order
    for part, size in enumerate((1500, 10, 2500)):
        titles = [f"t{part}-{i}" for i in range(size)]
        expected.extend(titles)
        pq.write_table(pa.table({"title": titles}), os.path.join(folder, f"part-{part:03d}.parquet"),
                       row_group_size=700)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {r.page_id: r.title for r in number_parquet_rows(spark.read.parquet(folder)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == dict(enumerate(expected))
