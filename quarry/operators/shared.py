"""How many groups two items have in common, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a group whose pairs are counted together; a larger group is cut into blocks.
BLOCK = 200
#: Pairs that one task counts (a few hundred MB of its memory).
PAIRS_PER_TASK = 1_000_000


def pair_partitions(members: DataFrame, group: str) -> int:
    """Into how many partitions ``shared_counts`` of ``members`` should be dealt, by its number of pairs.

    A group has far more pairs than members, so the bytes of the members say little about the work.
    """
    size = F.col("_size")
    pairs = (members.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias("_size"))
             .agg(F.sum(size * (size - 1) / 2)).first()[0] or 0)
    return max(members.sparkSession.sparkContext.defaultParallelism, int(pairs // PAIRS_PER_TASK) + 1)


def busy_items(members: DataFrame, group: str, item: str) -> DataFrame:
    """The items with more pairs than one task should count, and among how many ``parts`` to divide these.

    There is at most one such item for every ``PAIRS_PER_TASK`` pairs.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    return (members.join(sizes, group).groupBy(item).agg(F.sum("_size").alias("_pairs")).filter(F.col("_pairs") > PAIRS_PER_TASK)
            .select(item, F.ceil(F.col("_pairs") / PAIRS_PER_TASK).cast("int").alias("parts")))


def shared_counts(members: DataFrame, group: str, item: str, block: int = BLOCK, busy: DataFrame | None = None) -> DataFrame:
    """Pairs of different items ``a < b`` that share a group, with the number of groups ``shared``.

    ``members`` holds each (group, item) once. A group's items are dealt into blocks, and each two
    blocks of a group meet in a row of their own, so a large group is the work of many tasks. Pairs are
    counted in each task before the shuffle, which so carries a pair once per task at most. Store the
    result, or what is made of it, with ``pair_partitions`` partitions to bound the memory of a task.

    With ``busy``, a stored table of the ``busy_items``, each pair is listed both ways, as (a, b) and
    (b, a). Each item is then sent the lists it stands in, which take far fewer bytes than their pairs,
    and its pairs are counted in one task, those of a busy item in several. This suits many items whose
    pairs seldom repeat. As there are twice as many pairs and a task holds more of each, store the
    result with four times as many partitions.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    blocks = F.ceil(F.col("_size") / block).cast("int")
    dealt = (members.join(sizes, group)
             .select(F.col(group).alias("group"), F.col(item).alias("item"), blocks.alias("blocks"),
                     F.pmod(F.xxhash64(item), blocks).cast("int").alias("block"))
             .select("group", "item", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    met = (dealt.groupBy("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
           .agg(F.sort_array(F.collect_list(F.when(F.col("block") <= F.col("other"), F.col("item")))).alias("left"),
                F.sort_array(F.collect_list(F.when(F.col("block") > F.col("other"), F.col("item")))).alias("right")))
    if busy is not None:
        return _counts_by_item(met, busy.select(F.col(item).alias("a"), "parts"))
    within = F.transform("left", lambda x, i: F.transform(F.slice("left", i + 2, F.size("left")), lambda y: F.struct(x.alias("a"), y.alias("b"))))
    across = F.transform("left", lambda x: F.transform("right", lambda y: F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))))
    pairs = met.select(F.explode(F.when(F.col("low") == F.col("high"), within).otherwise(across)).alias("row"))
    return pairs.select(F.inline("row")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def _counts_by_item(met: DataFrame, busy: DataFrame) -> DataFrame:
    """The pairs of blocks that meet (``low``, ``high``, ``left``, ``right``), both ways, counted by their first item."""
    one_way = F.struct(F.col("left").alias("items"), F.when(F.col("low") == F.col("high"), F.col("left")).otherwise(F.col("right")).alias("others"))
    other_way = F.struct(F.col("right").alias("items"), F.col("left").alias("others"))  # no items if a block meets itself
    lists = met.select(F.inline(F.array(one_way, other_way))).select(F.explode("items").alias("a"), "others")
    parts = F.coalesce("parts", F.lit(1))
    in_part = F.filter("others", lambda b: F.pmod(F.xxhash64(b), F.col("parts")) == F.col("part"))
    dealt = (lists.join(busy, "a", "left").select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
             .select("a", "part", F.when(F.col("parts").isNull(), F.col("others")).otherwise(in_part).alias("others")))
    return (dealt.repartition("a", "part").select("a", "part", F.explode("others").alias("b")).filter("a != b")
            .groupBy("a", "part", "b").agg(F.count(F.lit(1)).alias("shared")).select("a", "b", "shared"))
