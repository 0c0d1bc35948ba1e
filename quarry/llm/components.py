"""Connected components of a link table, for links between any comparable ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.work import WorkTables


def connected_components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """Label each end of ``links`` (a, b) with the smallest id it is connected to.

    Every round, nodes whose label has changed offer it to their neighbours, a node takes the
    smallest one offered, and then its label's own label, so labels cross a chain in a
    logarithmic number of rounds. Returns ``node, component``; nodes without links are not
    listed.
    """
    both = tables.keep(links.select("a", "b").unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a"))))
    labels = tables.keep(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("component")))
    changed = tables.keep(labels.filter("component != node"))  # every node's own id is offered already
    while True:
        offers = (both.join(changed.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer")))
        offered = tables.keep(labels.join(offers, "node", "left")
                              .select("node", F.least("component", "offer").alias("component")))
        roots = offered.select(F.col("node").alias("component"), F.col("component").alias("root"))
        jumped = tables.keep(offered.join(roots, "component", "left")
                             .select("node", F.coalesce("root", "component").alias("component")))
        tables.drop(changed)
        changed = tables.keep(jumped.join(labels.withColumnRenamed("component", "before"), "node")
                              .filter(F.col("component") != F.col("before")).select("node", "component"))
        tables.drop(labels, offered)
        labels = jumped
        if changed.isEmpty():
            tables.drop(both, changed)
            return labels
