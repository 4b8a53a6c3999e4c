"""Connected components of a graph given as a table of links, without gathering any component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (long columns ``a`` and ``b``); the root is the smallest node.

    Large-star and small-star steps alternate until the links no longer change: each
    step hangs the neighbours of a node on its smallest neighbour, so a component of n
    nodes becomes a star in about log(n) rounds with no more links than it began with.
    The links of each round go to the checkpoint folder, so a lost executor costs no
    earlier round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = stars.checkpoint()  # else each use in the first step would search the links again
    before = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    # Kept, as in the next step, so that the join sees a plain table and Spark can split a node with very many links.
    least = least.checkpoint()
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them; links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
    moved = links.join(least, "a")
    return (moved.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
            .union(least.select("a", F.col("low").alias("b"))).distinct())
