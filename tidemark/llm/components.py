"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``edges(a, b)``; a component shares one root.

    Every node points to a smaller one of its component.  In each round the
    pointers over an edge are offered to its other end and to what that end
    points to, the least offer is taken, and then each node follows its pointer
    one step further.  Distances halve, so long chains take few rounds, and
    nothing is gathered by component.
    """
    both = checkpointed(edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*"))
    roots = checkpointed(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        here = roots.select(F.col("node").alias("a"), F.col("root").alias("above"))
        there = roots.select(F.col("node").alias("b"), F.col("root").alias("offer"))
        offers = (
            both.join(here, "a")
            .join(there, "b")
            .select(F.explode(F.array("a", "above")).alias("node"), "offer")
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        taken = roots.join(offers, "node").select("node", "root", F.least("root", "offer").alias("next"))
        further = taken.select(F.col("node").alias("next"), F.col("next").alias("last"))
        moved = taken.join(further, "next").select("node", F.least("next", "last").alias("root"), (F.col("last") < F.col("root")).alias("changed"))
        moved = checkpointed(moved)
        roots = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            return roots
