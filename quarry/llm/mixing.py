"""Mixing sources to target weights, with exact block quotas per output shard.

Each source's rows are dealt into blocks by a hash, and the blocks are permuted. A source
whose target exceeds its size is passed over whole and then in part; the last block taken
is cut where the target is reached. How many blocks of each source an output shard gets is
drawn by a splitting tree: the set of shards is halved again and again, and the blocks of
each half are a uniform draw without replacement, so that the quotas follow the
multivariate hypergeometric law and add up exactly. Each shard then takes the next blocks
of the permuted order and shuffles its rows locally. Shards grow in number with the data;
past a million blocks, blocks grow instead, which bounds the work of drawing quotas.

Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.sources.work import WorkTables

BLOCK_ROWS = 1000
#: Blocks of all sources, about: beyond it, each holds more than ``BLOCK_ROWS`` rows.
MOST_BLOCKS = 1 << 20
#: A shard gets at most so many blocks, but there are never fewer shards than ``OUTPUT_SHARDS``.
SHARD_BLOCKS = 16
OUTPUT_SHARDS = 32
#: A source is repeated at most so many times.
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """``sources`` (size, weight) with ``target``: all sizes shared out by weight.

    A target stops at ``max_passes`` times the source's size, and the excess is shared by
    weight among the others until none is above. Each step is one aggregation of the table.
    """
    limit = F.col("size") * float(max_passes)
    total = sources.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    level = -1.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(F.sum(F.when(full, limit)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            return sources.withColumn("target", limit)
        next_level = (total - (row["used"] or 0.0)) / row["open"]
        if next_level <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = next_level


def _half(counts: Column, take: Column, node: Column) -> Column:
    """Blocks per source in a uniform draw of ``take`` blocks out of ``counts``."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda s, c: s + c)

    def one_source(state: Column, count: Column) -> Column:
        numbers = F.when(count > 0, F.sequence(F.lit(1).cast("bigint"), count)).otherwise(
            F.array().cast("array<bigint>"))

        def one_block(s: Column, i: Column) -> Column:
            chance = F.pmod(F.xxhash64(node, s["rest"], i), F.lit(1 << 30)) / float(1 << 30)
            hit = (chance * s["rest"] < s["need"]).cast("bigint")
            return F.struct((s["need"] - hit).alias("need"), (s["rest"] - 1).alias("rest"), (s["got"] + hit).alias("got"))

        start = F.struct(state["need"].alias("need"), state["rest"].alias("rest"), F.lit(0).cast("bigint").alias("got"))
        end = F.aggregate(numbers, start, one_block)
        return F.aggregate(F.array(end), state, lambda s, e: F.struct(
            e["need"].alias("need"), e["rest"].alias("rest"), F.concat(s["out"], F.array(e["got"])).alias("out")))

    start = F.struct(take.alias("need"), total.alias("rest"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(counts, start, one_source)["out"]


def shard_quotas(sources: DataFrame, shards: int = OUTPUT_SHARDS) -> DataFrame:
    """Split the blocks of each source (key, draws) among output shards.

    Returns ``key, bounds``: shard i takes the source's draws ``bounds[i-1] .. bounds[i] - 1``.
    Shards get the same number of blocks, give or take one.
    """
    listed = F.sort_array(F.collect_list(F.struct("key", "draws")))
    nodes = sources.agg(listed.alias("all")).select(
        F.col("all.key").alias("keys"), F.col("all.draws").alias("counts"), F.lit(0).alias("low"), F.lit(shards).alias("high"))
    total = sources.agg(F.coalesce(F.sum("draws"), F.lit(0))).first()[0]
    share = lambda shard: F.floor(F.lit(total) * shard / F.lit(shards)).cast("bigint")
    for level in range((shards - 1).bit_length()):
        if level == 5:  # from here on, many tasks split the sets of shards
            nodes = nodes.repartition(32, "low")
        middle = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")
        nodes = nodes.withColumn("mid", middle).withColumn(
            "first", _half(F.col("counts"), share(F.col("mid")) - share(F.col("low")), F.hash("low", "high")))
        sides = F.array(
            F.struct(F.col("first").alias("counts"), "low", F.col("mid").alias("high")),
            F.struct(F.zip_with("counts", "first", lambda a, b: a - b).alias("counts"), F.col("mid").alias("low"), "high"))
        nodes = (nodes.select("keys", F.explode(sides).alias("side")).select("keys", "side.*")
                 .filter("low < high"))
    upto = F.sum("n").over(Window.partitionBy("key").orderBy("low"))
    return (nodes.select("low", F.explode(F.arrays_zip(F.col("keys").alias("key"), F.col("counts").alias("n"))).alias("x"))
            .select("low", "x.*").withColumn("upto", upto)
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("low", "upto"))).alias("ordered"))
            .select("key", F.col("ordered.upto").alias("bounds")))


def _place(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with its source as a key that null has as well, and its place in the shuffle."""
    return docs.select("*", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key"),
                       F.xxhash64("doc_id", "text", F.lit(seed)).alias("place"))


def _dealt_draws(draws: DataFrame, shards: int) -> DataFrame:
    """The shard of every draw of every source, as ``key, draw, shard``."""
    ranges = F.transform("bounds", lambda upto, i: F.struct(
        i.alias("shard"), F.coalesce(F.get("bounds", i - 1), F.lit(0)).alias("first"), upto.alias("upto")))
    return (shard_quotas(draws, shards).select("key", F.explode(ranges).alias("r")).select("key", "r.*")
            .filter("first < upto")
            .select("key", F.explode(F.sequence("first", F.col("upto") - 1)).alias("draw"), "shard"))


def mixing_plan(placed: DataFrame, weights: DataFrame, tables: WorkTables, block_rows: int = BLOCK_ROWS,
                shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """What to take of each block of each source, from rows (key, place, size).

    ``shards`` lists the output shard of each copy of the block; its last copy may be cut
    at the place ``cut``.
    """
    sized = tables.keep(placed.groupBy("key").agg(F.sum("size").alias("size"), F.count("key").alias("n"))
                        .join(weights, "key"))
    rows = sized.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sources = tables.keep(targets(sized).withColumn("blocks", F.ceil(F.col("n") / max(block_rows, rows / MOST_BLOCKS))))
    passes = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    sources = sources.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("size"))

    cut_up = placed.join(sources.select("key", "blocks"), "key").withColumn("block", F.pmod("place", "blocks"))
    order = Window.partitionBy("key").orderBy(F.xxhash64("key", "block"), "block")
    blocks = tables.keep(
        cut_up.groupBy("key", "block").agg(F.sum("size").alias("words"))
        .withColumn("position", F.row_number().over(order) - 1).withColumn("upto", F.sum("words").over(order))
        .join(sources.withColumnRenamed("size", "source_size"), "key")
        .withColumn("room", F.col("rest") - F.col("upto") + F.col("words")))
    in_block = Window.partitionBy("key", "block").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cuts = (cut_up.join(blocks.filter("room > 0 and room < words").select("key", "block", "room"), ["key", "block"])
            .withColumn("middle", F.sum("size").over(in_block) - F.col("size") / 2)
            .filter("middle <= room").groupBy("key", "block").agg(F.max("place").alias("cut")))
    blocks = (blocks.join(cuts, ["key", "block"], "left")
              .withColumn("cut", F.when(F.col("room") >= F.col("words"), F.lit((1 << 63) - 1)).otherwise(F.col("cut"))))
    blocks = tables.keep(blocks.withColumn("cut", F.when(F.col("rest") > 0, F.col("cut"))))
    copies = F.col("passes") + F.col("cut").isNotNull().cast("int")
    draws = tables.keep(blocks.groupBy("key").agg(F.sum(copies).alias("draws")))
    total = draws.agg(F.coalesce(F.sum("draws"), F.lit(0))).first()[0]
    drawn = (blocks.filter(copies > 0)
             .select("key", "block", "blocks", "position", F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1)).alias("copy"))
             .select("key", "block", "copy", (F.col("copy") * F.col("blocks") + F.col("position")).alias("draw")))
    shards = (drawn.join(_dealt_draws(draws, max(OUTPUT_SHARDS, -(-total // shard_blocks))), ["key", "draw"])
              .groupBy("key", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("dealt"))
              .select("key", "block", F.col("dealt.shard").alias("shards")))
    return tables.keep(blocks.join(shards, ["key", "block"], "left")
                       .select("key", "block", "blocks", "passes", "cut", "source_size", "target",
                               F.coalesce("shards", F.array().cast("array<int>")).alias("shards")))


def _taken(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """``placed`` with ``shards``: the output shard of every copy that the mix takes."""
    sizes = plan.groupBy("key").agg(F.first("blocks").alias("blocks"))
    copies = (F.col("passes") + F.coalesce((F.col("place") <= F.col("cut")).cast("int"), F.lit(0))).cast("int")
    return (placed.join(sizes, "key").withColumn("block", F.pmod("place", "blocks")).drop("blocks")
            .join(plan, ["key", "block"]).withColumn("shards", F.slice("shards", F.lit(1), copies)))


def source_weights(placed: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating over the sources in code point order, null last."""
    order = Window.orderBy(F.col("key") == "", "key")
    return (placed.select("key").distinct()
            .select("key", (F.pmod(F.row_number().over(order) - 1, F.lit(3)) + 1).alias("weight")))


def _placed_sizes(docs: DataFrame, tables: WorkTables, seed: int) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return tables.keep(_place(docs, seed).select("doc_id", "key", "place", words.alias("size")))


def source_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    tables = WorkTables(spark, "mixing")
    placed = _placed_sizes(read_table(spark, tables_dir, "documents"), tables, seed=1)
    taken = _taken(placed, mixing_plan(placed, source_weights(placed), tables))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed documents: rows the mix takes more than once repeat, others may be left out.

    The rows come shard by shard, shuffled within each. A null source is a source of its own;
    texts without words add nothing to a source but follow its blocks; rows equal in id and
    text are taken together.
    """
    tables = WorkTables(spark, "mixing")
    placed = _placed_sizes(docs, tables, seed=1)
    plan = mixing_plan(placed, source_weights(placed), tables)
    rows = _place(docs.select("doc_id", "text", "source", F.struct("*").alias("row")), seed=1).select("row", "key", "place")
    return (_taken(rows, plan).select("row", "place", F.explode("shards").alias("shard"))
            .repartition("shard").sortWithinPartitions("shard", F.xxhash64("place", "shard")).select("row.*"))
