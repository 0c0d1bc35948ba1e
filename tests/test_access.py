import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import access_log as L
from quarry.plans import access as A
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (A.records_query, A.ACCESS_RECORDS_SQL),
    (A.rejects_query, A.ACCESS_REJECTS_SQL),
    (A.stats_overall_query, A.ACCESS_STATS_OVERALL_SQL),
    (A.stats_by_status_query, A.ACCESS_STATS_BY_STATUS_SQL),
    (A.stats_by_host_query, A.ACCESS_STATS_BY_HOST_SQL),
    (A.stats_by_endpoint_query, A.ACCESS_STATS_BY_ENDPOINT_SQL),
    (A.stats_windowed_query, A.ACCESS_STATS_WINDOWED_SQL),
    (A.sliding_window_counts_query, A.ACCESS_SLIDING_WINDOW_COUNTS_SQL),
    (A.arrival_window_counts_query, A.ARRIVAL_WINDOW_COUNTS_SQL),
    (A.top_endpoints_query, A.TOP_ENDPOINTS_SQL),
    (A.top_hosts_query, A.TOP_HOSTS_SQL),
    (A.status_counts_per_hour_query, A.STATUS_COUNTS_PER_HOUR_SQL),
    (A.late_dropped_window_counts_query, A.ACCESS_WINDOW_COUNTS_LATE_DROPPED_SQL),
    (A.late_drop_counts_query, A.ACCESS_LATE_DROP_COUNTS_SQL),
    (A.user_agent_profiles_query, A.USER_AGENT_PROFILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


def test_sample_lines(spark):
    # made-up access lines: an offset time, a '-' size, a combined-format tail, junk, an
    # empty line, a leading blank, an impossible date and a lower-case method and month
    lines = spark.createDataFrame([
        ('10.0.0.1 - u1 [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.1" 200 100', ),
        ('10.0.0.2 - - [01/Jan/2024:01:01:39 +0100] "GET /a HTTP/1.1" 304 -', ),
        ('10.0.0.1 - u1 [01/Jan/2024:00:01:40 +0000] "POST /b HTTP/1.1" 500 300 "-" "agent x"', ),
        ('not a log line', ), ('', ), (' 10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1', ),
        ('10.0.0.1 - - [30/Feb/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1', ),
        ('10.0.0.1 - - [01/jan/2024:00:00:00 +0530] "get /x y HTTP/1.1" 200 1', ),
    ], "value string")
    recs = L.access_records(lines).collect()
    assert len(recs) == 3
    assert str(recs[1].ts) == "2024-01-01 00:01:39"
    assert recs[1].bytes is None and recs[1].status == 304
    stats = L.stats_by(L.access_records(lines)).first()
    assert (stats.requests, stats.sized, stats.total_bytes, stats.min_bytes, stats.max_bytes,
            stats.avg_bytes) == (3, 2, 400, 100, 300, 200.0)
    assert L.access_rejects(lines).count() == 5
    windows = A.window_stats(L.access_records(lines)).orderBy("window_start").collect()
    assert [w.requests for w in windows] == [2, 1]


def test_bytes_quantiles_within_rank_error(spark, sf001):
    got = {r.status: r for r in A.bytes_quantiles_query(spark, sf001).collect()}
    _, rows = duckdb_rows(f"SELECT status, list(bytes ORDER BY bytes) FROM ({A.ACCESS_RECORDS_SQL}) "
                          "WHERE bytes IS NOT NULL GROUP BY status", sf001)
    assert len(got) == len(rows) > 0
    for status, values in rows:
        n = len(values)
        row = got[status]
        assert row.sized == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_distinct_hosts_per_hour(spark, sf001):
    recs = A._records(spark, sf001)
    got = {r.window_start: (r.requests, r.hosts) for r in A.distinct_hosts_per_hour(recs).collect()}
    exact = {r.window_start: (r.requests, r.hosts) for r in
             L.flatten_window(recs.groupBy(L.windowed(recs, "1 hour")).agg(
                 F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts"))).collect()}
    assert got.keys() == exact.keys()
    for key, (requests, hosts) in exact.items():
        assert got[key][0] == requests
        if hosts < 100:
            assert got[key][1] == hosts
        else:
            assert abs(got[key][1] - hosts) <= 0.05 * hosts


def test_late_drop_summary_adds_up(spark, sf001):
    summary = A.late_drop_summary(A._lines(spark, sf001)).first()
    assert summary.kept + summary.dropped == A._records(spark, sf001).count()
    assert summary.dropped > 0


def test_host_clusters_cover_every_host(spark, sf001):
    clusters = A.host_clusters_query(spark, sf001)
    hosts = A._records(spark, sf001).select("host").distinct().count()
    assert clusters.count() == hosts
    crawler = clusters.filter(F.col("host") == "198.51.100.77").first()
    assert crawler is not None and crawler.cluster == 0
