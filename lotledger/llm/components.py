"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.text import saved


def _to_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with, for each a, the least node among a and all its b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _each(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Edges (a, b) from each of the given pairs of columns, in one pass over the rows."""
    edges = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs])
    return rows.select(F.explode(edges).alias("edge")).select("edge.a", "edge.b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; the component is its least node.

    ``edges`` has columns ``a`` and ``b``. Each round first ties a node's greater
    neighbours to its least one, then its smaller neighbours, until every node
    hangs on the least of its component. Rounds grow with the logarithm of the
    longest path. Minima are taken before anything is shuffled, so a node with
    very many edges costs no more than its edges do. Both halves of a round are
    saved, so each plan reads the edges twice: once for the minima, once to join them.
    """
    current, before = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = _each(current, ("a", "b"), ("b", "a"))
        large = saved(_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        current = saved(_each(_to_least(large), ("a", "m"), ("b", "m")).where("a <> b").distinct())
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = state
