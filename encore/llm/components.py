"""Connected components of a graph given as links, by repeated contraction.

Nodes get a fixed random order.  Each round points every node at its neighbour of first rank, follows
those pointers twice, and replaces the ends of the links by what they point at.  Links inside a
component vanish.  The random order makes even long chains shrink by a large factor per round, and a
hub costs no more than its links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.lineage import settle


def connected_components(links: DataFrame) -> DataFrame:
    """From links between comparable ids: (id, component), the component being its smallest id.

    Direction, repeats, links of a node to itself and NULL ends don't matter; ids without a link to
    another id are not returned.
    """
    a, b = links.columns[:2]
    left = settle(_between(links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(_node(a).alias("a"), _node(b).alias("b"))))
    labels = left.select(F.col("a").alias("node"), F.col("b").alias("top")).limit(0)
    first_round = True
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        up = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to"))
        further = up.select(F.col("node").alias("to"), F.col("to").alias("top"))
        up = settle(up.join(further, "to").select("node", "top"))
        if first_round:
            labels, first_round = up, False
        else:
            step = up.select(F.col("node").alias("top"), F.col("top").alias("next"))
            labels = labels.join(step, "top", "left").select("node", F.coalesce("next", "top").alias("top"))
        ends = [up.select(F.col("node").alias(side), F.col("top").alias(f"{side}_top")) for side in "ab"]
        moved = left.join(ends[0], "a").join(ends[1], "b")
        left = settle(_between(moved.select(F.col("a_top").alias("a"), F.col("b_top").alias("b"))))
    labels = settle(labels.select(F.col("node.id").alias("id"), "top"))
    smallest = labels.groupBy("top").agg(F.min("id").alias("component"))
    return labels.join(smallest, "top").select("id", "component")


def with_more_links(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after ``links`` are added, found from the links between components alone."""
    if links.isEmpty():
        return components
    a, b = links.columns[:2]
    for side in (a, b):
        own = components.select(F.col("id").alias(side), F.col("component").alias(f"{side}_part"))
        links = links.join(own, side, "left")
    joined = settle(connected_components(links.select(F.coalesce(f"{a}_part", a).alias("a"), F.coalesce(f"{b}_part", b).alias("b"))))
    further = joined.select(F.col("id").alias("component"), F.col("component").alias("further"))
    moved = components.join(further, "component", "left").select("id", F.coalesce("further", "component").alias("component"))
    return moved.union(joined.join(components, "id", "left_anti"))


def _node(id: str) -> Column:
    return F.struct(F.xxhash64(id).alias("rank"), F.col(id).alias("id"))


def _between(links: DataFrame) -> DataFrame:
    """Distinct links between two nodes, the one of first rank in front."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
