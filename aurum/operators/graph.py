"""Connected components of records linked by pairs or through shared keys.

Records that share a key value (an e-mail address, a phone number) are linked
to the smallest record with that value, so a key shared by many records costs
one link per record instead of one per pair.

The links are then rewritten in rounds of two steps until every record points
straight at the smallest record of its component:

* large star: the greater neighbours of a record move to its smallest neighbour;
* small star: the smaller neighbours of a record move to the smallest of them.

The number of rounds grows with the logarithm of the longest chain.  Each step
is an aggregation with partial minima and one join, and each round is
checkpointed, so the lineage stays short and a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.session import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def component_labels(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node in ``pairs`` that has a smaller linked node.

    ``component`` is the smallest node of the component.  Nodes that are the
    smallest of their component, and nodes without links, have no row.
    """
    shared_dir(pairs.sparkSession)  # make sure a reliable checkpoint folder is set
    links = (pairs.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state or seen[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
        links = _small_star(_large_star(links)).checkpoint()


def connected_components(edges: DataFrame, nodes: DataFrame, node: str = "node",
                         key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` holds (node, key) pairs; ``nodes`` every node (isolated ones
    included).  Returns (node, component).
    """
    held = edges.select(F.col(node).alias("a"), F.col(key).alias("k")).where(F.col("k").isNotNull())
    first = held.groupBy("k").agg(F.min("a").alias("b"))
    labels = component_labels(held.join(first, "k").select("a", "b"))
    return (nodes.select(F.col(node).alias("node")).distinct().join(labels, "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))
