"""Inputs on any storage: table folders named by URI, and line ends inside adjacency fields."""

import pytest

from quarry.operators.adjacency import parse_adjacency
from quarry.sources.tables import read_table, stream_table
from quarry.streaming.runner import run_available


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_stream_reads_a_table_folder_by_path_and_uri(spark, scratch, prefix):
    spark.range(50).repartition(4).write.parquet(f"{scratch}/numbers.parquet")
    folder = f"{prefix}{scratch}"
    stream = stream_table(spark, folder, "numbers", read_table(spark, folder, "numbers").schema)
    run_available(stream.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/out").count() == 50


@pytest.mark.parametrize("end", ["\r", "\u0085", "\u2028", "\n"])
def test_line_ends_are_not_part_of_an_id(spark, end):
    lines = spark.createDataFrame([(f"7{end}: 1",), (f"5: 1 3{end}",)], "value STRING")
    assert [(r.page_id, r.outlinks) for r in parse_adjacency(lines).select("page_id", "outlinks").collect()] == [(5, [1])]


def test_ids_beyond_bigint(spark):
    big = "9" * 30
    lines = spark.createDataFrame([(f"{big}: 1",), (f"5: {big} 2",)], "value STRING")
    assert [(r.page_id, r.outlinks) for r in parse_adjacency(lines).select("page_id", "outlinks").collect()] == [(5, [2])]
