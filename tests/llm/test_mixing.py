"""Source mixing: targets, block quotas, and what the mix takes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_documents, mixing_plan, shard_quotas, source_mix_query, targets
from quarry.sources.work import WorkTables


def plain_targets(sizes, weights, cap):
    """Share by weight, cut at the cap, share the excess again, until none is above."""
    result, open_ = {}, set(sizes)
    left = sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if level * weights[s] >= cap * sizes[s]}
        if not above:
            return result | {s: level * weights[s] for s in open_}
        for s in above:
            result[s] = cap * sizes[s]
            left -= result[s]
        open_ -= above
    return result


@pytest.mark.parametrize("sizes", [[5, 5, 5], [1, 2, 1000, 0], [100], [1, 1, 1, 10_000], [0, 0]])
def test_targets_equal_repeated_sharing(spark, sizes):
    weights = [i % 3 + 1 for i in range(len(sizes))]
    table = spark.createDataFrame(list(zip(range(len(sizes)), sizes, weights)), "key INT, size LONG, weight INT")
    got = {r.key: r.target for r in targets(table).collect()}
    want = plain_targets(dict(enumerate(sizes)), dict(enumerate(weights)), 3)
    assert got == pytest.approx(want)


def test_quotas_add_up(spark):
    draws = {"a": 70, "b": 0, "c": 31, "d": 7}
    table = spark.createDataFrame(list(draws.items()), "key STRING, draws LONG")
    bounds = {r.key: r.bounds for r in shard_quotas(table, shards=5).collect()}
    assert {k: b[-1] for k, b in bounds.items()} == draws
    parts = {k: [b - a for a, b in zip([0, *v], v)] for k, v in bounds.items()}
    assert all(n >= 0 for v in parts.values() for n in v)
    totals = [sum(v[i] for v in parts.values()) for i in range(5)]
    assert max(totals) - min(totals) <= 1


@pytest.fixture()
def tables(spark, scratch):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 20, 300])), rng.choice(["a", "a", "a", "b", "é", None]))
            for i in range(900)]
    rows += [(900, None, "a"), (901, "x y", "only"), (901, "x y", "only"), (None, "null id", "b")]
    (spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING").withColumn("shards", F.lit("clash"))
     .write.parquet(f"{scratch}/documents.parquet"))
    return scratch


def test_mix_comes_near_its_targets(spark, tables):
    rows = source_mix_query(spark, tables).collect()
    again = source_mix_query(spark, tables).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert len(rows) == 904
    assert all(r.taken <= 3 * r.size for r in rows)
    by_target = {}
    for r in rows:
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert len(by_target) == 5
    assert all(abs(sum(taken) - target) <= 300 for (_, target), taken in by_target.items())


def test_stage_repeats_what_the_mix_takes(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = mix_documents(spark, docs, tables)
    assert mixed.columns == docs.columns
    copies = sum(len(r.shards) for r in source_mix_query(spark, tables).collect())
    assert mixed.count() == copies
    assert mix_documents(spark, docs.limit(0), tables).count() == 0


def test_shards_grow_with_the_data(spark):
    placed = spark.range(4000).select(F.when(F.col("id") % 4 > 0, "=hot").otherwise("=b").alias("key"),
                                      F.xxhash64("id").alias("place"), F.lit(3).cast("long").alias("size"))
    weights = spark.createDataFrame([("=hot", 1), ("=b", 2)], "key STRING, weight INT")
    plan = mixing_plan(placed, weights, WorkTables(spark, "mixing"), block_rows=10, shard_blocks=4).collect()
    assert len(plan) == 400
    shards = Counter(shard for row in plan for shard in row.shards)
    copies = sum(row.passes + (row.cut is not None) for row in plan)
    assert copies == shards.total() and len(shards) == -(-copies // 4)
    assert max(shards.values()) <= 4 and min(shards.values()) >= 3
