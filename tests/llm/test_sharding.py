"""The keyed permutation, its inverse, and gapless shards of stored tables."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.sharding import assign_shards, document_shards_query, permute, row_at


@pytest.mark.parametrize("count", [1, 2, 3, 17, 64, 65, 1000])
def test_permutation_and_inverse(count):
    numbers = np.arange(count)
    places = permute(numbers, count)
    assert sorted(places) == list(range(count))
    assert (row_at(places % 7, places // 7, count, shards=7) == numbers).all()
    if count > 60:
        assert (places != permute(numbers, count, seed=2)).any()


@pytest.mark.parametrize("rows", [0, 3, 205])
def test_shards_are_even_and_gapless(spark, scratch, rows):
    table = spark.createDataFrame([(i // 2 or None, None, "old") for i in range(rows)], "doc_id LONG, text STRING, slot STRING")
    table.repartition(3).write.parquet(f"{scratch}/t")
    placed = assign_shards(spark.read.parquet(f"{scratch}/t"), shards=8).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == rows
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(i, [])) for i in range(8)]
    assert max(sizes) - min(sizes) <= 1


def test_columns_named_like_inner_ones_are_kept(spark, scratch):
    names = ["_file", "_row", "_before", "_number", "_place", "row", "number", "place", "a.b"]
    spark.range(9).select(*[F.col("id").alias(n) for n in names]).write.parquet(f"{scratch}/t")
    placed = assign_shards(spark.read.parquet(f"{scratch}/t"), shards=4)
    assert placed.columns == [*names, "shard", "slot"]
    assert sorted(tuple(r)[:-2] for r in placed.collect()) == [(i,) * len(names) for i in range(9)]


def test_documents_equal_the_formula_row_by_row(spark, scratch):
    texts = ["", None, "é", "plain", "plain", "x" * 100_000, *map(str, range(90))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_shards_query(spark, scratch).collect()}
    assert len(got) == len(texts)
    for number, text in enumerate(texts):
        row, data = got[number], (text or "").encode()
        place = int(permute(np.array([number]), len(texts))[0])
        assert (row.size, row.text_crc32) == (len(data) + 16, None if text is None else zlib.crc32(data))
        assert (row.law, row.shard, row.slot, row.grown_shard) == ("rows", place % 40, place // 40, None)
