"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataspark.plans.stored import store


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` holds undirected links between whole numbers, repeats and self-links included;
    null ends are ignored. Each round merges every node into the least of the nodes at most two
    links away, and goes on with the links between the merged nodes. A group that has become one
    node has no links left, so later rounds don't read it again. New numbers are drawn for the
    merged nodes each time, so chains shrink by a constant share too, whatever their order.
    """
    ends = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    links, rounds = store(_between(ends)), []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
        # The hash maps each number to one of its own, so merged nodes stay apart.
        merged = both.join(near, "b").groupBy("a").agg(F.xxhash64(F.min("low")).alias("into"))
        merged = store(merged.withColumnRenamed("a", "node"))
        rounds.append(merged)
        sides = [merged.select(F.col("node").alias(end), F.col("into").alias(f"{end}_into")) for end in ("a", "b")]
        renamed = links.join(sides[0], "a").join(sides[1], "b")
        links = store(_between(renamed.select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))))
    return _unfolded(rounds) if rounds else links.toDF("node", "component")


def _between(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _unfolded(rounds: list[DataFrame]) -> DataFrame:
    """The smallest first node of each group, carried through the ``rounds`` and back."""
    named, least = [], None
    for merged in rounds:
        low = merged.withColumn("low", F.col("node")) if least is None else merged.join(least.withColumnRenamed("into", "node"), "node")
        least = low.groupBy("into").agg(F.min("low").alias("low"))
        named.append((merged, least))
    found = None
    for merged, least in reversed(named):
        if found is not None:
            later = found.select(F.col("node").alias("into"), "component")
            least = least.join(later, "into", "left").select("into", F.coalesce("component", "low").alias("low"))
        found = merged.join(least, "into").select("node", F.col("low").alias("component"))
    return found
