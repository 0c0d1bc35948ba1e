"""Sessions, next matches and shared groups, with one key that holds most rows."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators import shared
from quarry.operators.ordered import next_match, sessions
from quarry.operators.shared import busy_items, shared_counts
from quarry.plans import access, links, topics
from quarry.sources.work import WorkTables
from tests.oracle import assert_same_rows

CASES = [
    (access.sessions_query, access.ACCESS_SESSIONS_SQL),
    (links.related_pages_query, links.RELATED_PAGES_SQL),
    (topics.directory_usage_query, topics.DIRECTORY_USAGE_SQL),
    (topics.next_allowed_query, topics.NEXT_ALLOWED_SQL),
]
START = datetime(2026, 3, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, query, sql, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def test_sessions_break_at_exactly_the_gap(spark):
    minutes = {"hot": [0, 29, 58, 88, 117.999, 148, 148, 177], "one": [5], "edge": [0, 30, 59.9999]}
    rows = [(host, START + timedelta(minutes=m)) for host, times in minutes.items() for m in times]
    random.Random(1).shuffle(rows)
    found = {(r.host, r.session_start, r.session_end, r.requests)
             for r in sessions(spark.createDataFrame(rows, "host string, ts timestamp"), "host").collect()}
    at = lambda m: START + timedelta(minutes=m)
    assert found == {("hot", at(0), at(58), 3), ("hot", at(88), at(117.999), 2), ("hot", at(148), at(177), 3),
                     ("one", at(5), at(5), 1), ("edge", at(0), at(0), 1), ("edge", at(30), at(59.9999), 2)}


def test_a_busy_host_is_counted_before_its_rows_are_ordered(spark):
    events = spark.range(200_000).select(F.lit("hot").alias("host"), F.timestamp_seconds(F.col("id") % 86_400).alias("ts"))
    row, = sessions(events, "host").collect()
    assert row.requests == 200_000
    plan = sessions(events, "host")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("partial_count")  # printed from the top: the count comes first


def test_next_match_of_a_hot_user_across_ranges(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["hot"] * 8 + ["a", "b"]), START + timedelta(seconds=draw.randint(0, 400)), draw.random() < 0.2, i)
            for i in range(3000)] + [("never", START, False, 3000), ("late", START, True, 3001), ("late", START, False, 3002)]
    table = spark.createDataFrame(rows, "user string, ts timestamp, ok boolean, id int")
    made = {r.id: r.next and r.next.id for r in next_match(table, "user", "ts", F.col("ok"), ["id"], [], WorkTables(spark, "t")).collect()}
    for user, ts, _, i in rows:
        later = [(t, j) for u, t, ok, j in rows if ok and u == user and t > ts]
        assert made[i] == (min(later)[1] if later else None)


@pytest.mark.parametrize("block", [200, 7])
def test_shared_counts_with_a_large_group(spark, block):
    draw = random.Random(3)
    groups = {0: set(range(60))} | {g: set(draw.sample(range(80), draw.randint(0, 6))) for g in range(1, 60)}
    members = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g int, item int")
    expected = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    assert {(r.a, r.b): r.shared for r in shared_counts(members, "g", "item", block).collect()} == expected


@pytest.mark.parametrize("block", [200, 7])
@pytest.mark.parametrize("pairs_per_task", [50, 1_000_000])
def test_shared_counts_both_ways(spark, monkeypatch, block, pairs_per_task):
    monkeypatch.setattr(shared, "PAIRS_PER_TASK", pairs_per_task)
    draw = random.Random(4)
    groups = {0: set(range(60))} | {g: {5, *draw.sample(range(80), draw.randint(0, 6))} for g in range(1, 60)}
    rows = [(g, i) for g, items in groups.items() for i in items] + [(None, 1), (None, 2), (1, None)]
    members = spark.createDataFrame(rows, "g int, item int")
    busy = WorkTables(spark, "t").keep(busy_items(members, "g", "item"))
    parts = {r.item: r.parts for r in busy.collect()}
    assert parts.get(5, 0) > 5 if pairs_per_task == 50 else not parts
    once = {(r.a, r.b): r.shared for r in shared_counts(members, "g", "item", block).collect()}
    both = shared_counts(members, "g", "item", block, busy).collect()
    assert len(both) == 2 * len(once)
    assert {(r.a, r.b): r.shared for r in both} == once | {(b, a): n for (a, b), n in once.items()}


def test_pairs_of_an_item_are_counted_without_a_shuffle_of_pairs(spark):
    members = spark.range(100).selectExpr("id % 9 AS g", "id AS item")
    busy = WorkTables(spark, "t").keep(busy_items(members, "g", "item"))
    plan = shared_counts(members, "g", "item", busy=busy)._jdf.queryExecution().executedPlan().toString()
    top = plan[:plan.index("Exchange")]  # printed from the top: what follows the last shuffle
    assert "Generate explode(others" in top and top.count("HashAggregate") == 2


def test_pairs_are_dealt_by_their_number(spark, monkeypatch):
    # few rows that make many pairs: one page links to 60 others, which a single task would otherwise pair
    monkeypatch.setattr(shared, "PAIRS_PER_TASK", 100)
    edges = spark.range(60).select(F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst"))
    assert shared.pair_partitions(edges, "src") == 60 * 59 // 2 // 100 + 1
    before = spark.conf.get("spark.sql.shuffle.partitions")
    related = links.related_pages(edges, 60)
    assert related.count() == 600 and {r.shared for r in related.collect()} == {1}
    assert len(related.inputFiles()) > 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
