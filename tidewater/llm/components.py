"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many links are few: the smallest neighbour of each node is broadcast, at 16
# bytes a node, and a pass takes few tasks, as starting more would take longer.
FEW_LINKS = 1 << 19
FEW_TASKS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; root is the smallest
    node that can be reached.

    Each pass hangs the neighbours of a node on the smallest of them, first
    those above it, then those below. Long chains take a number of passes that
    grows with the logarithm of their length. Passes are cut with reliable
    checkpoints, and only two numbers of each come to the driver.
    """
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        few = state[0] <= FEW_LINKS
        edges = edges.coalesce(FEW_TASKS) if few else edges
        edges = _hang_on_smallest(_hang_on_smallest(edges, True, few), False, few).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _hang_on_smallest(edges: DataFrame, above: bool, few: bool) -> DataFrame:
    """Link neighbours above (or below) each node to its smallest neighbour."""
    # a > b holds for every edge
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if above else edges
    smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    smallest = F.broadcast(smallest.coalesce(FEW_TASKS)) if few else smallest
    moved = around.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"), F.col("a").alias("centre"))
    if above:
        moved = moved.where("a > centre").select("a", "b")
    else:
        moved = moved.select("a", "b").unionByName(smallest.select("a", F.col("least").alias("b")))
    moved = moved.where("a != b").distinct()
    return moved.coalesce(FEW_TASKS) if few else moved
