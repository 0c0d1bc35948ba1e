"""Iterative link-graph analyses: dead-end peeling, PageRank, components and reachability.

The graph's nodes are the titled ids 0..N-1 and its arcs are the distinct
``(src, dst)`` pairs of valid adjacency lines with both ends below N (self-links
included). Every loop is a sequence of DataFrame joins and aggregations; each round's
state is written as a table in the shared checkpoint folder and read back, so plans stay
short and a lost executor recomputes one round at most. Tables of finished rounds are deleted
by the run that wrote them. Arcs that every round joins are partitioned once and kept. Spark's driver only reads one number per round to decide when to stop.
Joins on node ids are left to adaptive execution, which splits the oversized partitions
that hub pages (nodes with a large share of all arcs) would otherwise put into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import adjacency as A
from quarry.sources.tables import read_table
from quarry.sources.work import WorkTables

#: Arcs in one partition of the kept arcs (about 100 MB).
ARCS_PER_PARTITION = 4_000_000
#: A component label is common if more than one in so many nodes bears it; so there are fewer common labels than this.
COMMON_LABELS = 1000
#: Largest table that a round of the search for cycles sends to every task, by way of Spark's driver.
ROUND_BROADCAST_BYTES = 256 * 1024


def _graph(spark: SparkSession, tables_dir: str) -> tuple[int, DataFrame]:
    titles = read_table(spark, tables_dir, "page_titles")
    lines = read_table(spark, tables_dir, "link_lines")
    node_count = titles.count()
    arcs = A.distinct_arcs(A.link_edges(A.parse_adjacency(lines)), node_count)
    return node_count, arcs


def _by_end(arcs: DataFrame, end: str) -> DataFrame:
    """Stored arcs, partitioned by one end and kept by the executors: joins on it leave them in place."""
    parts = max(arcs.sparkSession.sparkContext.defaultParallelism, arcs.count() // ARCS_PER_PARTITION)
    placed = arcs.repartition(parts, end).persist()
    placed.count()
    return placed


def _nodes(spark: SparkSession, node_count: int) -> DataFrame:
    return spark.range(node_count).select(F.col("id").alias("page_id"))


def dead_end_rounds(spark: SparkSession, node_count: int, arcs: DataFrame) -> DataFrame:
    """Repeatedly remove nodes all of whose arcs lead to removed nodes.

    Round 1 removes nodes with no arc; round r removes the remaining nodes whose arcs
    all lead to nodes removed before r. Nodes on or leading to a cycle stay and are not
    returned. Each round's removals are appended to a table with their round number.
    Only a node's number of arcs left changes, so a round joins the removed nodes with the
    arcs that lead to them.
    """
    tables = WorkTables(spark, "dead-end-rounds")
    out = f"{tables.root}/removed"
    stored = tables.keep(arcs.select("src", "dst"))
    by_target = _by_end(stored, "dst")
    out_deg = stored.groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("n"))
    left = tables.keep(_nodes(spark, node_count).join(out_deg, "page_id", "left")
                       .select("page_id", F.coalesce("n", F.lit(0)).alias("arcs_left")))
    round_no = 0
    while True:
        removed = left.filter("arcs_left = 0")
        if removed.isEmpty():
            break
        round_no += 1
        removed.select("page_id", F.lit(round_no).alias("round")).write.mode("append").parquet(out)
        lost = (by_target.join(removed.select(F.col("page_id").alias("dst")), "dst")
                .groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("n")))
        still = tables.keep(left.filter("arcs_left > 0").join(lost, "page_id", "left")
                            .select("page_id", (F.col("arcs_left") - F.coalesce("n", F.lit(0))).alias("arcs_left")))
        tables.drop(left)
        left = still
    by_target.unpersist()
    tables.drop(stored, left)
    if round_no == 0:
        return spark.createDataFrame([], "page_id BIGINT, round INT")
    return spark.read.parquet(out)


def page_rank(spark: SparkSession, node_count: int, arcs: DataFrame, steps: int = 20,
              damping: float = 0.85) -> DataFrame:
    """Damped power iteration; the rank of nodes without arcs is spread evenly.

    Each step: r'(p) = (1-d)/N + d * (sum of r(q)/out(q) over arcs q->p + D/N), where D
    is the total rank of nodes without arcs (a scalar subquery of the step). The
    weighted arcs are placed by source once; each step brings the ranks to them and sums
    the contributions together with a zero row per node, so every node keeps a rank
    without a second join.
    """
    if node_count == 0:
        return spark.createDataFrame([], "page_id BIGINT, rank DOUBLE")
    tables = WorkTables(spark, "page-rank")
    n = float(node_count)
    out_deg = arcs.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    stored = tables.keep(arcs.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w")))
    weighted = _by_end(stored, "src")
    nodes = (_nodes(spark, node_count)
             .join(stored.select(F.col("src").alias("page_id")), "page_id", "left_semi")
             .select("page_id", F.lit(True).alias("has_out")))
    ranks = tables.keep(_nodes(spark, node_count).join(nodes, "page_id", "left")
                        .select("page_id", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                                F.lit(1.0 / n).alias("rank")))
    for _ in range(steps):
        dangling = ranks.filter(~F.col("has_out")).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        received = (weighted.join(ranks.select(F.col("page_id").alias("src"), "rank"), "src")
                    .select(F.col("dst").alias("page_id"), (F.col("rank") * F.col("w")).alias("c"),
                            F.lit(None).cast("boolean").alias("has_out")))
        every_node = ranks.select("page_id", F.lit(0.0).alias("c"), "has_out")
        next_ranks = tables.keep(
            every_node.unionByName(received).groupBy("page_id")
            .agg(F.sum("c").alias("received"), F.max("has_out").alias("has_out"))
            .select("page_id", "has_out",
                    (F.lit((1.0 - damping) / n)
                     + F.lit(damping) * (F.col("received") + dangling / F.lit(n))).alias("rank")))
        tables.drop(ranks)
        ranks = next_ranks
    weighted.unpersist()
    tables.drop(stored)
    return ranks.select("page_id", "rank")


def _lower(labels: DataFrame, lower: DataFrame) -> DataFrame:
    """``labels`` with the components in ``lower`` (page_id, component) applied."""
    return (labels.join(lower.withColumnRenamed("component", "lower"), "page_id", "left")
            .select("page_id", F.coalesce("lower", "component").alias("component")))


def _labels_in_use(labels: DataFrame) -> DataFrame:
    """Each label in use with its number of nodes and its own label (``next``)."""
    parents = labels.select(F.col("page_id").alias("component"), F.col("component").alias("next"))
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("nodes")).join(parents, "component")


def _label_moves(labels: DataFrame, in_use: DataFrame, node_count: int) -> DataFrame:
    """Nodes whose label has a smaller label of its own, with that one as ``component``.

    The few common labels are broadcast, so that a giant component's nodes stay where they are
    instead of meeting in one task.
    """
    is_common = F.col("nodes") * COMMON_LABELS > node_count
    common = F.broadcast(in_use.filter(is_common).select("component", "next"))
    rare = in_use.filter(~is_common & (F.col("next") < F.col("component"))).select("component", "next")
    return (labels.join(common, "component").filter(F.col("next") < F.col("component"))
            .unionByName(labels.join(common, "component", "left_anti").join(rare, "component"))
            .select("page_id", F.col("next").alias("component")))


def components(spark: SparkSession, node_count: int, arcs: DataFrame) -> DataFrame:
    """Weakly connected components, each labelled by its smallest page id.

    Labels start as the node's own id and only decrease, always to an id of the same
    component. Each round, nodes whose label dropped offer it to their neighbours (arcs
    in both directions) and a node takes the smallest label offered; then every node
    takes its label's own label (pointer jumping), which lets labels cross long chains
    in a logarithmic number of rounds. The loop ends when no label drops.
    """
    tables = WorkTables(spark, "components")
    both = tables.keep(
        arcs.filter(F.col("src") != F.col("dst")).select("src", "dst")
        .unionByName(arcs.filter(F.col("src") != F.col("dst"))
                     .select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct())
    labels = tables.keep(_nodes(spark, node_count)
                         .select("page_id", F.col("page_id").alias("component")))
    changed = labels
    while True:
        offers = (changed.select(F.col("page_id").alias("src"), "component").join(both, "src")
                  .groupBy(F.col("dst").alias("page_id")).agg(F.min("component").alias("offer")))
        improved = (offers.join(labels, "page_id")
                    .filter(F.col("offer") < F.col("component"))
                    .select("page_id", F.col("offer").alias("component")))
        offered = tables.keep(_lower(labels, improved))
        in_use = tables.keep(_labels_in_use(offered))
        new_labels = tables.keep(_lower(offered, _label_moves(offered, in_use, node_count)))
        new_changed = tables.keep(
            new_labels.join(labels.withColumnRenamed("component", "old"), "page_id")
            .filter(F.col("component") < F.col("old")).select("page_id", "component"))
        for finished in {id(t): t for t in (labels, changed, offered, in_use)}.values():
            tables.drop(finished)
        labels, changed = new_labels, new_changed
        if changed.isEmpty():
            break
    tables.drop(both, changed)
    return labels


def reachable(spark: SparkSession, node_count: int, arcs: DataFrame, source: int = 0) -> DataFrame:
    """Nodes reachable from ``source`` along arcs, with the fewest arcs needed (``hops``).

    Breadth-first: each round follows the arcs out of the last round's new nodes and
    keeps the nodes not seen before; visited nodes are appended to a table.
    """
    if not 0 <= source < node_count:
        return spark.createDataFrame([], "page_id BIGINT, hops INT")
    tables = WorkTables(spark, "reachable")
    out = f"{tables.root}/visited"
    stored = tables.keep(arcs.select("src", "dst"))
    by_src = _by_end(stored, "src")
    frontier = tables.keep(_nodes(spark, node_count).filter(F.col("page_id") == source))
    frontier.select("page_id", F.lit(0).alias("hops")).write.parquet(out)
    hops = 0
    while True:
        hops += 1
        visited = spark.read.parquet(out).select("page_id")
        step = tables.keep(frontier.select(F.col("page_id").alias("src")).join(by_src, "src")
                           .select(F.col("dst").alias("page_id")).distinct()
                           .join(visited, "page_id", "left_anti"))
        if step.isEmpty():
            break
        step.select("page_id", F.lit(hops).alias("hops")).write.mode("append").parquet(out)
        tables.drop(frontier)
        frontier = step
    by_src.unpersist()
    tables.drop(stored, frontier, step)
    return spark.read.parquet(out)


def _trimmed(arcs: DataFrame, tables: WorkTables) -> DataFrame:
    """Stored ``arcs`` without those before or after which no other follows, again and again."""
    count = arcs.count()
    while count:
        into, out_of = arcs.select(F.col("dst").alias("src")).distinct(), arcs.select(F.col("src").alias("dst")).distinct()
        kept = tables.keep(arcs.join(into, "src", "left_semi").join(out_of, "dst", "left_semi").select("src", "dst"))
        tables.drop(arcs)
        arcs, before, count = kept, count, kept.count()
        if count == before:
            break
    return arcs


def _least_ancestors(arcs: DataFrame, tables: WorkTables) -> DataFrame:
    """For every node with an arc out of it, the smallest id from which arcs lead to it (or its own)."""
    labels = tables.keep(arcs.select(F.col("src").alias("page_id")).distinct().withColumn("component", F.col("page_id")))
    changed = labels
    while True:
        offers = (changed.select(F.col("page_id").alias("src"), "component").join(arcs, "src")
                  .groupBy(F.col("dst").alias("page_id")).agg(F.min("component").alias("offer")))
        improved = tables.keep(offers.join(labels, "page_id").filter(F.col("offer") < F.col("component"))
                               .select("page_id", F.col("offer").alias("component")))
        if changed is not labels:
            tables.drop(changed)
        if improved.isEmpty():
            return labels
        lowered = tables.keep(_lower(labels, improved))
        tables.drop(labels)
        labels, changed = lowered, improved


def cycle_groups(spark: SparkSession, arcs: DataFrame) -> DataFrame:
    """Nodes from which arcs lead back to themselves, grouped by the nodes that reach each other.

    Nodes that nothing leads to or from are trimmed. Every other node takes the smallest id that
    reaches it as its colour. A node of its own colour and those of that colour that reach it are a
    group. Groups lie within one colour, so only arcs within colours, without the groups found, go
    on to the next round. Returns ``page_id``, ``cycle_group`` (the group's smallest id) and ``group_pages``.
    """
    tables = WorkTables(spark, "link-cycles", ROUND_BROADCAST_BYTES)
    out = f"{tables.root}/groups"
    empty = spark.createDataFrame([], "page_id BIGINT, cycle_group BIGINT")
    empty.write.parquet(out)
    left = _trimmed(tables.keep(arcs.filter("src != dst").select("src", "dst")), tables)
    while not left.isEmpty():
        colour = _least_ancestors(left, tables)
        of_src, of_dst = (colour.select(F.col("page_id").alias(end), F.col("component").alias(f"of_{end}")) for end in ("src", "dst"))
        within = tables.keep(left.join(of_src, "src").join(of_dst, "dst").filter("of_src = of_dst")
                             .select("src", "dst", F.col("of_src").alias("cycle_group")))
        members = tables.keep(colour.filter("page_id = component").select("page_id", F.col("component").alias("cycle_group")))
        reached = [members]
        while not reached[-1].isEmpty():
            known = reached[0]
            for step in reached[1:]:
                known = known.unionByName(step)
            reached.append(tables.keep(
                within.join(reached[-1].select(F.col("page_id").alias("dst")), "dst").select(F.col("src").alias("page_id"), "cycle_group")
                .distinct().join(known.select("page_id"), "page_id", "left_anti")))
        for step in reached[1:]:
            members = members.unionByName(step)
        members = tables.keep(members)
        members.write.mode("append").parquet(out)
        rest = within.select("src", "dst")
        for end in ("src", "dst"):
            rest = rest.join(members.select(F.col("page_id").alias(end)), end, "left_anti")
        rest = tables.keep(rest.select("src", "dst"))
        tables.drop(left, colour, within, members, *reached)
        left = _trimmed(rest, tables)
    found = spark.read.parquet(out)
    sizes = tables.keep(found.groupBy("cycle_group").agg(F.count(F.lit(1)).alias("group_pages")))
    larger = found.join(sizes.filter("group_pages > 1"), "cycle_group").select("page_id", "cycle_group", "group_pages")
    alone = (arcs.filter("src = dst").select(F.col("src").alias("page_id")).distinct().join(larger, "page_id", "left_anti")
             .select("page_id", F.col("page_id").alias("cycle_group"), F.lit(1).cast("long").alias("group_pages")))
    return tables.keep(larger.unionByName(alone))


# ---------------------------------------------------------------- queries over stored tables

def cycle_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, arcs = _graph(spark, tables_dir)
    return cycle_groups(spark, arcs)


def dead_end_closure_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    node_count, arcs = _graph(spark, tables_dir)
    return dead_end_rounds(spark, node_count, arcs)


def page_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    node_count, arcs = _graph(spark, tables_dir)
    return page_rank(spark, node_count, arcs)


def components_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    node_count, arcs = _graph(spark, tables_dir)
    return components(spark, node_count, arcs)


def reachable_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    node_count, arcs = _graph(spark, tables_dir)
    return reachable(spark, node_count, arcs)
