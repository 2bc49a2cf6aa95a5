"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). Each round is two aggregations and two joins over the edge
list, never over a whole component, and the number of rounds grows with log^2 of the vertex
count rather than with the length of the longest chain. Lineage is cut with ``checkpoint()`` in
the session's checkpoint folder every round, so a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import ensure_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges (src, dst) with src > dst, no self loops, no repeats."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest member of u's closed neighbourhood."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("m", "src").alias("m"))
    return _canonical(
        both.join(low, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("src").agg(F.min("dst").alias("m"))
    moved = edges.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    kept = low.select("src", F.col("m").alias("dst"))
    return _canonical(moved.unionByName(kept))


def _unchanged(new: DataFrame, old: DataFrame) -> bool:
    """True when two distinct edge lists hold exactly the same edges."""
    if new.count() != old.count():
        return False
    return new.join(old, ["src", "dst"], "left_anti").limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """(vertex, component) for every vertex touched by an edge; component is its smallest vertex."""
    ensure_checkpoint_dir(edges.sparkSession)
    current = _canonical(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))).checkpoint()
    for _ in range(max_rounds):
        previous = current
        current = _small_star(_large_star(previous)).checkpoint()
        if _unchanged(current, previous):
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence every edge points from a vertex to the smallest vertex of its component.
    members = current.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("vertex"), F.col("dst").alias("component"))
    return members.unionByName(roots).groupBy("vertex").agg(F.min("component").alias("component"))
