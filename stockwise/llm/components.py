"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.tables import stored

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge; the component is its smallest node.

    ``edges`` has the columns ``a`` and ``b``, in any direction and with repeats.
    Alternates two steps until nothing changes. In the first, each node links its
    larger neighbours to the smallest one it sees; in the second, it does so with
    its smaller neighbours. The number of edges never grows and each round about
    halves the depth, so a long chain takes a logarithmic number of rounds. A node's
    neighbours are only ever reduced to their minimum, never gathered.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges, seen = stored(edges, "edges"), None
    for _ in range(MAX_ROUNDS):
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return (
                edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
            )
        seen = now
        edges = stored(_link_smaller(_link_larger(edges)), "edges")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _link_larger(edges: DataFrame) -> DataFrame:
    """For each node, link its larger neighbours to the smallest of itself and its neighbours."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    # A node that is no edge's larger end is itself the smallest it sees.
    return (
        edges.join(least, F.col("b") == F.col("node"), "left")
        .select("a", F.coalesce("least", "b").alias("b"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """For each node, link itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = edges.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.filter("a > b").unionByName(own).distinct()
