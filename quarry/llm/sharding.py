"""A reproducible global shuffle into equal shards, computed row by row.

Rows of a stored table are numbered 0..N-1 in stored order. A Feistel network permutes the
numbers: it permutes the next power of four, and a number that lands outside 0..N-1 is
walked on along its cycle until it is back inside. Shard and slot follow from the permuted
number, and ``row_at`` inverts them, so any slot's row can be found without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import mix64
from quarry.operators.numbering import number_parquet_rows
from quarry.sources.tables import read_table

ROUNDS = 6
SHARDS = 40


def _walk(numbers: np.ndarray, count: int, seed: int, backward: bool) -> np.ndarray:
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix64(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 1000))
    out = numbers.astype(np.uint64)
    moving = np.arange(len(out))
    while len(moving):
        left, right = out[moving] >> half, out[moving] & mask
        if backward:
            for key in keys[::-1]:
                left, right = right ^ (mix64(left + key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (mix64(right + key) & mask)
        out[moving] = left << half | right
        moving = moving[out[moving] >= count]
    return out.astype(np.int64)


def permute(numbers: np.ndarray, count: int, seed: int = 1) -> np.ndarray:
    """The places of row numbers in the shuffled order of ``count`` rows."""
    return _walk(numbers, count, seed, backward=False)


def row_at(shard: np.ndarray, slot: np.ndarray, count: int, shards: int = SHARDS, seed: int = 1) -> np.ndarray:
    """The row numbers that lie in the given shards and slots."""
    return _walk(np.asarray(slot) * shards + shard, count, seed, backward=True)


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """``docs`` with ``shard`` (0..shards-1) and ``slot`` (0.. without gaps in each shard).

    ``docs`` must be columns of a table from ``spark.read.parquet``. Shard sizes differ by one row at
    most. The assignment depends on stored order only, so nulls, repeated rows and texts of
    any length make no difference; existing columns of these names are replaced.
    """
    count = docs.count()

    @F.pandas_udf("bigint")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), count, seed))

    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    return (number_parquet_rows(docs.select(kept.alias("row")), "number").select("row", place("number").alias("place"))
            .select("row.*", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).alias("slot")))


def document_shards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and its text's checksum."""
    placed = assign_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the shard and slot each belongs to."""
    return assign_shards(docs)
