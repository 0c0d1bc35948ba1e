"""Consecutive row numbers in stored order, computed without a global sort.

A listing's row id is its position in the whole listing: the files are taken in path
order and each file's rows in stored order. Both methods count the rows of each file (or
file split), turn those counts into starting offsets with a running sum over the small
per-split table, and add each row's position within its split. The
offsets of parquet files are stored first, so the planner knows their size when it chooses
how to join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root
from quarry.sources.work import WorkTables


def _offsets(sizes: DataFrame, order: list[str], start: int) -> DataFrame:
    earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn(
        "_before", F.lit(start) + F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))


def number_parquet_rows(table: DataFrame, name: str = "page_id", start: int = 0) -> DataFrame:
    """Add ``name`` = position of each row across the files of a parquet table.

    ``table`` must come straight from ``spark.read.parquet`` so that its hidden file
    metadata (path and row index within the file) is available.
    """
    located = table.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    sizes = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = WorkTables(table.sparkSession, "numbering").keep(
        _offsets(sizes, ["_file"], start).select("_file", "_before"))
    numbered = located.join(offsets, "_file")
    return numbered.select((F.col("_before") + F.col("_row")).alias(name),
                           *[c for c in table.columns])


def number_text_lines(spark: SparkSession, path: str, name: str = "page_id",
                      value: str = "title", start: int = 0) -> DataFrame:
    """Read a text listing and number its lines across splits and files.

    Text files have no stored row index, so each line gets a monotonically increasing
    id, which is consecutive within one file split. The lines are checkpointed once to
    the shared checkpoint folder so that counting and numbering see the same ids.
    """
    checkpoint_root(spark)
    lines = spark.read.text(path).select(
        F.col("value").alias(value),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"))
    lines = lines.checkpoint(eager=True)
    sizes = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"),
                                                 F.min("_mid").alias("_first"))
    offsets = _offsets(sizes, ["_file", "_block"], start).select("_file", "_block",
                                                                 "_before", "_first")
    numbered = lines.join(offsets, ["_file", "_block"])
    return numbered.select(
        (F.col("_before") + F.col("_mid") - F.col("_first")).alias(name), value)
