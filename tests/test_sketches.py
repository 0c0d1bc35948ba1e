"""Sketch-based estimates against exact answers, and their independence of partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.sketches import distinct_estimates, frequent_keys
from quarry.plans import visits as V
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_visitors_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = V.approx_distinct_counts_query(spark, tables).first()
    _, rows = duckdb_rows(V.DISTINCT_COUNTS_SQL, tables)
    _, visitors, visitees, pairs = rows[0]
    for estimate, exact in ((got.visitors, visitors), (got.visitees, visitees), (got.pairs, pairs)):
        if exact < 1000:
            assert estimate == exact
        else:
            assert abs(estimate - exact) <= 0.05 * exact


def test_distinct_estimates_ignore_partitioning(spark, sf001):
    keys = V.visit_keys(spark.read.parquet(f"{sf001}/visit_records.parquet"))
    families = {"pairs": V.PAIR_KEY}
    results = {distinct_estimates(keys.repartition(n), families, exact_below=10).first().pairs
               for n in (1, 3, 8)}
    assert len(results) == 1


def test_small_sets_are_exact(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).cast("string").alias("k"),
                                     (F.col("id") % 3).cast("string").alias("j"))
    row = distinct_estimates(df, {"k": ["k"], "j": ["j"], "kj": ["k", "j"]}).first()
    assert (row.k, row.j) == (997, 3)
    assert abs(row.kj - 2991) <= 0.05 * 2991


def test_frequent_keys_error_bound(spark):
    # made-up skewed keys: one key holds a third of the rows, a few hundred share the rest
    rows = ([("hot",)] * 3000 + [(f"k{i % 300}",) for i in range(5000)]
            + [(f"rare{i}",) for i in range(1000)])
    df = spark.createDataFrame(rows, "key string").repartition(4)
    n = df.count()
    exact = {r.key: r.c for r in df.groupBy("key").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.key: r.n_estimate for r in frequent_keys(df, ["key"], 0.01).collect()}
    for key, count in exact.items():
        estimate = got.get(key, 0)
        assert count - 0.01 * n <= estimate <= count
    assert got["hot"] >= 3000 - 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_visitees_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = V.approx_top_visitees_query(spark, tables).collect()
    counts = {(r.visitee_namefirst, r.visitee_namelast): r.n for r in
              V.visitee_counts_query(spark, tables).collect()}
    n = sum(counts.values())
    e = 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[9]
    returned = {(r.visitee_namefirst, r.visitee_namelast) for r in got}
    for r in got:
        assert abs(r.n_estimate - counts[(r.visitee_namefirst, r.visitee_namelast)]) <= e
    for key, count in counts.items():
        if count > tenth + 2 * e:
            assert key in returned
        if count < tenth - 2 * e:
            assert key not in returned
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
