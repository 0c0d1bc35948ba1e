"""Bounded samples of texts to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a text that a model learns from; models are applied to whole texts.
TRAINING_CHARS = 20_000


def training_texts(texts: DataFrame, documents: int, total: int) -> DataFrame:
    """At most ``documents`` different texts of the one-column table ``texts``, which has ``total`` rows.

    Texts are chosen by their hashes, so copies count once and the choice does not depend on how
    rows are stored. Each is cut to ``TRAINING_CHARS``.
    """
    name, = texts.columns
    order, range_of_hashes = F.xxhash64(name), 1 << 30
    part = int(min(1.0, documents / max(1, total)) * range_of_hashes)
    return (texts.filter(F.pmod(order, F.lit(range_of_hashes)) < part)
            .select(F.substring(name, 1, TRAINING_CHARS).alias(name), order.alias("order")).distinct()
            .orderBy("order", name).limit(documents).select(name)
            .repartition(texts.sparkSession.sparkContext.defaultParallelism))
