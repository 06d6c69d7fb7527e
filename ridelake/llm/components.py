"""Connected components of a graph held in tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.worktables import WorkTables


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: ``node`` and ``component``, the smallest node it reaches over links (src, dst).

    Every round ties each node to the smallest node next to it, and its other
    neighbours to that one too, so the distance to the smallest node shrinks by
    about half. Only aggregations with partial sums and equi-joins are used;
    each round is kept as a table in the shared work folder, so lost executors
    cost no more than a round.
    """
    kept = WorkTables(links.sparkSession, "components").keep
    # Edges point from a node to a smaller one.
    edges = links.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges, turn = kept(edges.distinct(), "links"), 0
    before = _state(edges)
    while True:
        turn += 1
        # Larger neighbours go to the smallest neighbour, the node itself included.
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        large = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        large = large.distinct()
        # Smaller neighbours and the node itself go to the smallest of them.
        least = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = large.join(least, "src").select(F.explode(F.array("src", "dst")).alias("src"), F.col("least").alias("dst"))
        edges = kept(small.where("src != dst").distinct(), f"round-{turn}")
        state = _state(edges)
        if state == before:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = state


def _state(edges: DataFrame) -> tuple:
    """A row count and checksum that tell whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
