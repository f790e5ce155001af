"""Connected components of links between long node ids, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.plans.workspace import pin


def components(links: DataFrame) -> DataFrame:
    """Map the nodes of ``links`` (a, b) to one id per connected component: node, component.

    Every node joins its least neighbour, which contracts the graph; links inside a contracted
    node vanish and parallel links fold into one.  With hashes as ids each pass removes a
    large share of the nodes, so a few passes over shrinking tables are enough.  No node's
    neighbours are ever gathered in one place.
    """
    edges = pin(links.select("a", "b").filter("a <> b").distinct(), "links")
    moves = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to"))
        move = pin(move, "moves")
        moves.append(move)
        left = edges.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        left = left.join(move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b").filter("x <> y")
        edges = pin(left.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    found = moves[0].select("node", F.col("to").alias("component"))
    for move in moves[1:]:
        later = move.select(F.col("node").alias("component"), "to")
        found = found.join(later, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return found
