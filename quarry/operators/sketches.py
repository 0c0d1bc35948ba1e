"""Bounded-memory summaries: distinct-count estimates and frequent-key summaries.

Both are Spark's mergeable sketch aggregates: one pass, combined before the shuffle, and no
task ever holds more than the sketch's fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Items an approx_top_k sketch tracks at least; it is exact while there are no more keys than that.
LEAST_TRACKED = 10_000


def distinct_estimates(df: DataFrame, families: Mapping[str, Sequence[str]],
                       exact_below: int = 1000, rsd: float = 0.015) -> DataFrame:
    """One row with an estimated distinct count per family of key columns.

    One pass takes two sketches of the 64-bit hashes of each family's keys. A theta sketch
    keeps the first 4,096 distinct hashes themselves, so its count is exact where it is
    below ``exact_below`` (4,096 at most). Beyond that the result is the HyperLogLog++
    estimate (relative standard deviation ``rsd``), which depends only on the set of keys,
    not on row order or partitioning.
    """
    def estimate(cols: Sequence[str]):
        key = F.xxhash64(*cols)
        few = F.theta_sketch_estimate(F.theta_sketch_agg(key))
        return F.when(few < exact_below, few).otherwise(F.approx_count_distinct(key, rsd))

    return df.agg(*[estimate(cols).alias(name) for name, cols in families.items()])


def frequent_keys(df: DataFrame, keys: Sequence[str], error: float) -> DataFrame:
    """Frequent keys with estimated counts, in one pass of bounded memory.

    Each estimate is within ``error * N`` of the key's count, N being the number of rows,
    and every key with more rows than that is present. Key columns must be strings without
    NULLs.
    """
    schema = T.StructType([T.StructField(k, T.StringType(), False) for k in keys])
    listed = math.ceil(round(1 / error, 6))
    tracked = max(LEAST_TRACKED, 4 * listed)  # the sketch errs by at most 3.5 / tracked
    found = df.agg(F.call_function("approx_top_k", F.to_json(F.struct(*keys)), F.lit(listed), F.lit(tracked)).alias("found"))
    return (found.select(F.inline("found")).select(F.from_json("item", schema).alias("key"), F.col("count").alias("n_estimate"))
            .select("key.*", "n_estimate"))
