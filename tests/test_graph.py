"""Iterative graph jobs against brute-force computations on the same arcs."""

import os
from collections import deque

import numpy as np
import pytest

from quarry.plans import graph as G


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def graph(request, spark, data_root):
    node_count, arcs = G._graph(spark, os.path.join(data_root, request.param))
    pairs = [(r.src, r.dst) for r in arcs.collect()]
    return node_count, arcs, pairs


def test_page_rank(spark, graph):
    n, arcs, pairs = graph
    out = np.zeros(n)
    for s, _ in pairs:
        out[s] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(20):
        nxt = np.zeros(n)
        for s, d in pairs:
            nxt[d] += r[s] / out[s]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (nxt + dangling / n)
    got = {row.page_id: row.rank for row in G.page_rank(spark, n, arcs).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[i] - r[i]) for i in range(n)) < 1e-12


def test_dead_end_rounds(spark, graph):
    n, arcs, pairs = graph
    succ = {i: set() for i in range(n)}
    for s, d in pairs:
        succ[s].add(d)
    removed = {}
    r = 0
    while True:
        r += 1
        now = [v for v in range(n) if v not in removed and all(t in removed for t in succ[v])]
        if not now:
            break
        for v in now:
            removed[v] = r
    got = {row.page_id: row.round for row in G.dead_end_rounds(spark, n, arcs).collect()}
    assert got == removed
    assert len(got) > 0


def test_components(spark, graph):
    n, arcs, pairs = graph
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for s, d in pairs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    smallest = {}
    for v in range(n):
        smallest.setdefault(find(v), v)
    expected = {v: smallest[find(v)] for v in range(n)}
    got = {row.page_id: row.component for row in G.components(spark, n, arcs).collect()}
    assert got == expected


def test_reachable(spark, graph):
    n, arcs, pairs = graph
    succ = {i: [] for i in range(n)}
    for s, d in pairs:
        succ[s].append(d)
    hops = {0: 0}
    queue = deque([0])
    while queue:
        v = queue.popleft()
        for t in succ[v]:
            if t not in hops:
                hops[t] = hops[v] + 1
                queue.append(t)
    got = {row.page_id: row.hops for row in G.reachable(spark, n, arcs).collect()}
    assert got == hops


def test_components_cross_a_long_chain_quickly(spark):
    # a made-up path 0-1-...-299 plus a separate pair, with arcs in mixed directions
    pairs = [(i, i + 1) if i % 3 else (i + 1, i) for i in range(299)] + [(301, 300)]
    arcs = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.page_id: r.component for r in G.components(spark, 303, arcs).collect()}
    expected = {i: 0 for i in range(300)}
    expected.update({300: 300, 301: 300, 302: 302})
    assert got == expected


def test_components_of_common_and_rare_labels(spark):
    # a made-up hub with 2,000 pages, whose own smallest id is behind a chain, and 1,000 separate chains of three
    pairs = [(1000, i) for i in range(1001, 3000)] + [(i, i + 1) for i in range(2999, 3020)] + [(3020, 0)]
    pairs += [(base + 2, base + 1) for base in range(4000, 7000, 3)] + [(base + 2, base) for base in range(4000, 7000, 3)]
    got = {r.page_id: r.component for r in G.components(spark, 7000, spark.createDataFrame(pairs, "src bigint, dst bigint")).collect()}
    expected = {i: i for i in range(7000)} | {i: 0 for i in range(1000, 3021)}
    expected |= {i: i - (i - 4000) % 3 for i in range(4000, 7000)}
    assert got == expected


def test_loops_leave_only_their_result(spark, sf0001):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(root))
    graph_queries = (G.page_rank_query, G.dead_end_closure_query, G.reachable_query, G.components_query)
    for query in graph_queries:
        query(spark, sf0001).count()
    left = [d for d in os.listdir(root) if d not in before]
    assert len(left) == len(graph_queries)
    assert all(len(os.listdir(os.path.join(root, d))) == 1 for d in left)


def plain_cycle_groups(pairs) -> set[tuple[int, int, int]]:
    follow = {}
    for s, d in pairs:
        follow.setdefault(s, set()).add(d)

    def reached(start):
        seen, queue = set(), deque(follow.get(start, ()))
        while queue:
            v = queue.popleft()
            if v not in seen:
                seen.add(v)
                queue.extend(follow.get(v, ()))
        return seen

    beyond = {v: reached(v) for v in follow}
    groups = {v: {u for u in beyond[v] if v in beyond.get(u, ())} for v in follow if v in beyond[v]}
    return {(v, min(group), len(group)) for v, group in groups.items()}


def test_cycle_groups(spark, graph):
    n, arcs, pairs = graph
    found = {tuple(r) for r in G.cycle_groups(spark, arcs).collect()}
    assert found == plain_cycle_groups(pairs)
    dead = {r.page_id for r in G.dead_end_rounds(spark, n, arcs).collect()}
    assert not dead & {page for page, _, _ in found}


@pytest.mark.parametrize("pairs", [
    [], [(1, 1)], [(0, 1), (1, 2)], [(0, 1), (1, 0), (1, 2), (2, 3), (3, 2), (3, 4), (5, 0)],
    [(i, i + 1) for i in range(9)] + [(9, 0), (20, 9), (20, 21), (21, 20), (4, 4), (9, 30), (30, 31), (31, 30), (31, 32)]])
def test_cycle_groups_of_small_graphs(spark, pairs):
    arcs = spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")
    assert {tuple(r) for r in G.cycle_groups(spark, arcs).collect()} == plain_cycle_groups(pairs)


def test_rounds_of_the_cycle_search_broadcast_little(spark, monkeypatch):
    writer = type(spark.range(1).write)
    limits, write = [], writer.parquet

    def noting(self, *args, **options):
        if "Join" in self._df._jdf.queryExecution().optimizedPlan().toString():
            limits.append(int(spark.conf.get("spark.sql.autoBroadcastJoinThreshold").rstrip("b")))
        return write(self, *args, **options)

    monkeypatch.setattr(writer, "parquet", noting)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    pairs = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 3), (5, 5)]
    found = {tuple(r) for r in G.cycle_groups(spark, spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")).collect()}
    assert found == plain_cycle_groups(pairs)
    assert limits and max(limits) <= 1_000_000
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
